"""PEM certificate chains and the endpoints that serve them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty
from rollbook.functions.expressions import full_match

# A single PEM certificate: base64 lines between the BEGIN and END markers.
PEM_BLOCK_PATTERN = (
    r"-----BEGIN CERTIFICATE-----\n(?:[a-zA-Z0-9+/=]++\r?\n)++-----END CERTIFICATE-----"
)


def split_pem_chain(chain: Column) -> Column:
    """Split a PEM chain into its certificates, in order, each ending in one LF. Returns null on any other content."""
    blocks = F.regexp_extract_all(chain, F.lit(PEM_BLOCK_PATTERN), 0)
    is_valid_chain = full_match(chain, rf"(?:{PEM_BLOCK_PATTERN}\s*+)++")
    return F.when(
        is_valid_chain, F.transform(blocks, lambda block: F.concat(block, F.lit("\n")))
    )


def extract_target_endpoints(targets: Column) -> Column:
    """Return every ``address:port`` of the load-balancer targets, or null if any target's ``ip_configs`` is null."""

    def format_endpoints(config: Column) -> Column:
        address = config["ip_address"]
        return or_empty(
            F.transform(
                config["ports"], lambda port: F.concat(address, F.lit(":"), port)
            )
        )

    configs = F.flatten(targets["ip_configs"])
    return F.array_compact(F.flatten(F.transform(configs, format_endpoints)))
