"""Redaction of PII in JSON records at any nesting depth, preserving all other content verbatim."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.detectors import findings
from rollbook.functions.expressions import bind, first_matching_label, record
from rollbook.functions.json_trees import (
    is_string_piece,
    leaf_text,
    pieces,
    extract_string_values,
)

EMAIL_INFO_TYPE = "EMAIL_ADDRESS"

_NAME_CHARACTERS = "A-Za-z0-9._+-"
_DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# In a JSON string, captures the text since the last match, then matches the next email. Escape sequences are skipped.
_NEXT_EMAIL_PATTERN = (
    rf"\G((?:[^\\{_NAME_CHARACTERS}]++|\\u....|\\.|[{_NAME_CHARACTERS}]++(?!{_DOMAIN}))*+)"
    rf"[{_NAME_CHARACTERS}]++{_DOMAIN}"
)


def deidentified(members: Column, personal_keys: Mapping[str, str]) -> Column:
    """Redact a record's ``json_members``, returning the new ``payload`` and the affected ``redacted_columns``.

    A non-null value under a PII key (ASCII case-insensitive) is replaced entirely by that key's info type.
    Under other keys, only email addresses in strings are replaced. Both fields are null for an unparseable record.
    """

    def redact_emails(token: Column) -> Column:
        redacted_token = F.regexp_replace(
            token, _NEXT_EMAIL_PATTERN, f"$1[{EMAIL_INFO_TYPE}]"
        )
        return F.when(is_string_piece(token), redacted_token).otherwise(token)

    def redact_member(member: Column) -> Column:
        json = member["json"]
        info_type = _get_pii_type(member, personal_keys)
        emails_redacted = F.when(
            json.contains("@"),
            F.array_join(F.transform(pieces(json), redact_emails), ""),
        )
        redacted_json = F.coalesce(
            F.concat(F.lit('"['), info_type, F.lit(']"')), emails_redacted, json
        )
        return member.withField("copy", redacted_json).withField(
            "is_personal", info_type.isNotNull()
        )

    def build_result(redacted_members: Column) -> Column:
        pairs = F.transform(
            redacted_members,
            lambda member: F.concat_ws(":", member["key_json"], member["copy"]),
        )
        changed = F.filter(
            redacted_members,
            lambda member: member["is_personal"] | (member["copy"] != member["json"]),
        )
        payload = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
        return record(payload=payload, redacted_columns=changed["key"])

    return bind(F.transform(members, redact_member), build_result)


def replacements(members: Column, personal_keys: Mapping[str, str]) -> Column:
    """List each ``original`` value that :func:`deidentified` replaces, with its ``info_type``.

    Each is located by its top-level ``column_name``, the ``string_no`` under that key, and its ``start_pos`` there.
    """

    def find_replacements(member: Column) -> Column:
        def build_entry(
            string_no: Column, start: Column, info_type: Column, original: Column
        ) -> Column:
            location = {
                "column_name": member["key"],
                "string_no": string_no,
                "start_pos": start.cast("int"),
            }
            return record(**location, info_type=info_type, original=original)

        def find_emails(text: Column, string_no: Column) -> Column:
            emails = findings(text, [EMAIL_INFO_TYPE])
            return F.transform(
                emails,
                lambda e: build_entry(
                    string_no, e["start_pos"], e["info_type"], e["quote"]
                ),
            )

        json = member["json"]
        info_type = _get_pii_type(member, personal_keys)
        full_value = F.array(
            build_entry(F.lit(0), F.lit(0), info_type, leaf_text(json))
        )
        return F.when(info_type.isNotNull(), full_value).otherwise(
            F.flatten(F.transform(extract_string_values(json), find_emails))
        )

    return F.flatten(F.transform(members, find_replacements))


def _get_pii_type(member: Column, personal_keys: Mapping[str, str]) -> Column:
    lower_key = F.translate(
        member["key"], string.ascii_uppercase, string.ascii_lowercase
    )
    keys_by_type = {}
    for key, info_type in personal_keys.items():
        keys_by_type.setdefault(info_type, []).append(key.encode().lower().decode())
    return F.when(
        member["json"] != "null",
        first_matching_label(
            {pii_type: lower_key.isin(keys) for pii_type, keys in keys_by_type.items()}
        ),
    )
