"""Arrow UDF that extracts repeated card elements from HTML pages.

Tracking nested elements requires a stack, which Spark expressions lack. Pages are tokenised with a single
regular expression, and attributes are parsed only for tags that a selector could match, which is
several times faster than a general-purpose HTML parser.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions.expressions import ColumnOrName

# Pickle the helpers by value with the UDF, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_VALUE = r""""[^"]*+"?|'[^']*+'?|[^\s>]*+"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+(?:{_VALUE}))*+"
_ATTRIBUTE = re.compile(rf"([^\s=/]+)(?:\s*=\s*({_VALUE}))?", re.ASCII)
# Unterminated markup matches to the end of the page, so no text is scanned twice.
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw_tag>(?i:script|style))(?![^\s/>]){_ATTRIBUTES}>?(?P<raw>.*?)(?:</(?i:(?P=raw_tag))\b[^>]*+>?|\Z)
      | (?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<complete>>?)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)

Selector = tuple[str, frozenset[str]]


def extract_cards(html: ColumnOrName, card: str, fields: Mapping[str, str]) -> Column:
    """Extract a page's cards, including nested ones, in document order. Never fails on malformed markup.

    Selectors have the form ``tag``, ``.class`` or ``tag.class``. Each field is the stripped text of the card's
    first matching descendant, or null if there is none.
    """
    card_selector = _parse_selector(card)
    field_selectors = [_parse_selector(text) for text in fields.values()]
    cards_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def parse_page(page: str) -> list[tuple]:
        cards = _find_card_spans(page, card_selector, field_selectors)
        return [
            tuple(span and "".join(_texts(page, *span)).strip() for span in spans)
            for spans in cards
        ]

    @F.arrow_udf(from_arrow_type(cards_type))
    def html_cards(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(page or "") for page in pages.to_pylist()], cards_type
        )

    return html_cards(html)


def _parse_selector(text: str) -> Selector:
    if not re.fullmatch(r"\.?[\w-]+(\.[\w-]+)*", text):
        raise ValueError(f"a selector reads tag, .class or tag.class, not {text!r}")
    tag, *classes = text.split(".")
    return tag.lower(), frozenset(classes)


def _matches_selector(selector: Selector, tag: str, attributes: str) -> bool:
    required_tag, required_classes = selector
    if required_tag not in ("", tag):
        return False
    class_attr = next(
        (
            value
            for name, value in _ATTRIBUTE.findall(attributes)
            if name.lower() == "class"
        ),
        "",
    )
    return required_classes.issubset(class_attr.strip("\"'").split())


def _find_card_spans(
    page: str, card_selector: Selector, field_selectors: Sequence[Selector]
) -> list[list]:
    """Return, for each card, the start and end offsets of each field's content in the page."""
    selector_tags = {tag for tag, _ in (card_selector, *field_selectors)}
    cards = []
    open_cards = []
    element_stack = []
    open_tag_counts = Counter()
    for markup in _MARKUP.finditer(page):
        _, _, is_end_tag, tag, attributes, is_complete = markup.groups()
        if not is_complete:
            continue
        tag = tag.lower()
        if not is_end_tag:
            span = [markup.end(), len(page)]
            element_stack.append((tag, span, len(open_cards)))
            open_tag_counts[tag] += 1
            if tag in selector_tags or "" in selector_tags:
                for field_index, selector in enumerate(field_selectors):
                    for spans in (
                        open_cards
                        if _matches_selector(selector, tag, attributes)
                        else ()
                    ):
                        spans[field_index] = spans[field_index] or span
                if _matches_selector(card_selector, tag, attributes):
                    cards.append([None] * len(field_selectors))
                    open_cards.append(cards[-1])
        # An end tag closes the innermost open element with that name and any unclosed elements inside it.
        closed_tag = None
        while (
            (is_end_tag or tag in VOID_TAGS)
            and closed_tag != tag
            and open_tag_counts[tag]
        ):
            closed_tag, span, num_outer_cards = element_stack.pop()
            open_tag_counts[closed_tag] -= 1
            span[1] = markup.start()
            del open_cards[num_outer_cards:]
    return cards


def _texts(page: str, start: int, end: int) -> Iterator[str]:
    for markup in _MARKUP.finditer(page, start, end):
        yield _unescape_html(page[start : markup.start()]) + (markup["raw"] or "")
        start = markup.end()
    yield _unescape_html(page[start:end])


def _unescape_html(text: str) -> str:
    # Truncate numeric character references: int() rejects thousands of digits, and eight already exceed Unicode.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
