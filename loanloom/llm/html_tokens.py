"""Tokenize HTML into tags and text, in linear time for any input."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Matches a tag, comment or declaration. An unterminated one matches to the end of the input.
_MARKUP = re.compile(
    r"""
    < (?: (?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?: [^/=>]++ | /(?!>) | =\s*+ (?:"[^"]*+"? | '[^']*+'? | [^\s>]*+) )*+)
          (?P<end>/?>)?
        | !-- (?: -?> | .*? (?:--!?>|\Z) )
        | (?:[!?] | /(?!\Z)) [^>]*+ >?
      )
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Truncate to eight digits, which is already outside the Unicode range, because int() rejects
# strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements whose content is not parsed as markup, per the HTML standard. Character references are
# decoded only in the first two.
_ESCAPABLE_RAW_TEXT = ("textarea", "title")
_RAW_TEXT = ("iframe", "noembed", "noframes", "noscript", "script", "style", "xmp")
_RAW_CONTENT = {
    name: re.compile(rf"(?:[^<]++|<(?!/{name}[\s/>]))*+", re.ASCII | re.IGNORECASE)
    for name in _ESCAPABLE_RAW_TEXT + _RAW_TEXT
} | {"plaintext": re.compile(".*", re.DOTALL)}


class Tag(NamedTuple):
    """A start or end tag with lowercased names. Duplicate attributes keep their first value."""

    name: str
    attributes: dict[str, str]
    is_end: bool
    is_self_closing: bool


def _unescape_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape_entities("".join(value)) for name, *value in matches
    }


def tokens(html: str) -> Iterator[Tag | str]:
    """Yield tags and the text between them, skipping comments and unterminated tags."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            yield _unescape_entities(html[position : markup.start()])
        position = markup.end()
        slash, name, attributes, end = markup.groups()
        if not end:
            continue
        tag = Tag(
            name.lower(), _parse_attributes(attributes), slash == "/", end == "/>"
        )
        yield tag
        if tag.name in _RAW_CONTENT and not (tag.is_end or tag.is_self_closing):
            content = _RAW_CONTENT[tag.name].match(html, position)
            yield (
                _unescape_entities(content[0])
                if tag.name in _ESCAPABLE_RAW_TEXT
                else content[0]
            )
            position = content.end()
    if position < len(html):
        yield _unescape_entities(html[position:])
