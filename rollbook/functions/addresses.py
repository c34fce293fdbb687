"""Numeric representation of IPv4 and IPv6 addresses and CIDR ranges.

An address is a struct with a ``width`` of 32 or 128 bits, stored left-aligned across ``high`` and ``low``. An IPv6
address with an embedded IPv4 address is still treated as IPv6. Malformed input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind, full_match, record
from rollbook.functions.registry import transform

ADDRESS_BIT_WIDTHS = (32, 128)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,7}"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


@transform
def ip_address(text: Column) -> Column:
    """Parse an IPv4 address (four octets without leading zeros) or an IPv6 address (groups of hex digits)."""
    return F.when(
        full_match(text, IPV4_PATTERN),
        _address(32, F.shiftleft(_ipv4_to_long(text), 32), F.lit(0)),
    ).when(text.contains(":"), bind(_normalize_ipv4_suffix(text), _parse_ipv6_address))


@transform
def ip_networks(text: Column) -> Column:
    """Parse a range into networks. Accepts an address with an optional ``/length``, or ``*`` for all IPv4 and IPv6."""

    def to_networks(address: Column) -> Column:
        length = F.when(
            text.contains("/"),
            F.regexp_extract(text, r"\A[^/]*/([0-9]+)\z", 1).try_cast("int"),
        )
        length = length.otherwise(address["width"])
        return F.when(length <= address["width"], F.array(ip_network(address, length)))

    all_networks = F.array(
        *[
            ip_network(_address(width, F.lit(0), F.lit(0)), F.lit(0))
            for width in ADDRESS_BIT_WIDTHS
        ]
    )
    return F.when(text == "*", all_networks).otherwise(
        bind(ip_address(F.substring_index(text, "/", 1)), to_networks)
    )


@transform
def ip_network(address: Column, length: Column) -> Column:
    """Return the network with prefix ``length`` that contains the address, by zeroing its host bits."""

    def mask_prefix(bits: Column, num_bits: Column) -> Column:
        mask = F.call_function(
            "shiftleft", F.lit(-1).cast("long"), 64 - F.least(num_bits, F.lit(64))
        )
        return F.when(num_bits > 0, bits.bitwiseAND(mask)).otherwise(0)

    high = mask_prefix(address["high"], length)
    low = mask_prefix(address["low"], length - 64)
    return record(width=address["width"], length=length, high=high, low=low)


def _address(width: int, high: Column, low: Column) -> Column:
    return record(width=F.lit(width), high=high.cast("long"), low=low.cast("long"))


def _ipv4_to_long(text: Column) -> Column:
    octets = [
        F.split_part(text, F.lit("."), F.lit(part)).try_cast("long")
        for part in (4, 3, 2, 1)
    ]
    return sum(octet * 256**power for power, octet in enumerate(octets))


def _normalize_ipv4_suffix(text: Column) -> Column:
    """Rewrite the IPv4 suffix of an IPv6 string, if any, as two hex groups."""
    suffix = F.substring_index(text, ":", -1)
    ipv4_value = _ipv4_to_long(suffix)
    hex_groups = F.format_string(
        "%x:%x", F.shiftright(ipv4_value, 16), ipv4_value % 2**16
    )
    normalized = F.concat(F.left(text, F.length(text) - F.length(suffix)), hex_groups)
    return F.when(full_match(suffix, IPV4_PATTERN), normalized).otherwise(text)


def _parse_ipv6_address(text: Column) -> Column:
    def pad_groups(side: int) -> Column:
        groups = F.regexp_extract_all(
            F.split_part(text, F.lit("::"), F.lit(side)), F.lit("[^:]+"), 0
        )
        return F.array_join(
            F.transform(groups, lambda group: F.lpad(group, 4, "0")), ""
        )

    def from_hex(hex_digits: Column) -> Column:
        return _address(
            128,
            *[F.conv(F.substring(hex_digits, start, 16), 16, -10) for start in (1, 17)],
        )

    num_omitted = 8 - F.regexp_count(text, F.lit("[^:]+"))
    is_compressed = full_match(text, f"(?:{_IPV6_GROUPS})?::(?:{_IPV6_GROUPS})?") & (
        num_omitted > 0
    )
    is_valid = is_compressed | (full_match(text, _IPV6_GROUPS) & (num_omitted == 0))
    return F.when(
        is_valid,
        bind(
            F.concat(
                pad_groups(1), F.repeat(F.lit("0000"), num_omitted), pad_groups(2)
            ),
            from_hex,
        ),
    )
