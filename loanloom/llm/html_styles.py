"""Resolve which elements a page's embedded stylesheets hide, in linear time.

Rules that select a tag, a class or id, or a tag combined with one of those follow the CSS cascade.
Any other rule, including any under a condition such as `@media`, may or may not apply and is
treated as uncertain. An uncertain rule never hides an element. If it makes elements visible, it
takes precedence on every element it could match, so errors favor keeping text over dropping it.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

from loanloom.llm.html_tokens import Tag

_HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "collapse"),
    ("visibility", "hidden"),
}
_SUPPORTED_DECLARATIONS = _HIDING_DECLARATIONS | {("visibility", "visible")}

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!?)")
_BRACKETED = re.compile(r"(?<=[(\[])[^)\]]*+")
_PSEUDO_ELEMENT = re.compile(r"::|:after|:before")
_TAG_AND_NAME = re.compile(r"\*?([\w-]*+)((?:[.#](?:[\w-]|\\.)++)?)")


def _sheets(tokens: Iterable[Tag | str]) -> Iterator[tuple[str, bool]]:
    """Yield the CSS of each style element and whether it applies only conditionally."""
    template_depth = 0
    for token, next_token in pairwise(tokens):
        if isinstance(token, str):
            continue
        if token.name == "template":
            template_depth = max(template_depth + (-1 if token.is_end else 1), 0)
        elif token.name == "style" and not token.is_end and isinstance(next_token, str):
            media = token.attributes.get("media", "").strip().lower()
            yield next_token, template_depth > 0 or media not in ("", "all", "screen")


def _parse_rules(css: str) -> Iterator[tuple[str, list[tuple[str, str, str]], bool]]:
    """Yield (selectors, declarations, is_nested) for each rule that sets display or visibility."""
    prelude_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2].strip())
        elif prelude_stack:
            prelude, declarations = prelude_stack.pop(), _DECLARATION.findall(
                text.lower()
            )
            # Only the last normal and the last !important declaration of a property can apply.
            effective = {
                (prop, importance): (prop, value, importance)
                for prop, value, importance in declarations
            }
            if effective and not prelude.startswith("@"):
                yield prelude, list(effective.values()), bool(prelude_stack)


def _parse_selector_subjects(selectors: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each selector's subject tag, its class or id, and whether it has other constraints."""
    # Commas between nested arguments could be mistaken for selector separators.
    has_arguments = "(" in selectors
    for selector in _BRACKETED.sub("", selectors).split(","):
        *context, subject = re.split(r"[\s>+~]+", selector.strip())
        if subject and not _PSEUDO_ELEMENT.search(subject):
            match = _TAG_AND_NAME.match(subject)
            is_complex = bool(context) or match[0] != subject or has_arguments
            yield match[1].lower(), match[2].replace("\\", ""), is_complex


class StyleSheets:
    """The stylesheets in a page's tokens. Each also applies to the elements that precede it."""

    def __init__(self, tokens: Iterable[Tag | str]) -> None:
        # Maps (tag, class or id), where either may be empty, to each property's priority and value.
        self._winners: dict[tuple[str, str], dict[str, tuple]] = {}
        rules = (
            (*rule, is_conditional)
            for css, is_conditional in _sheets(tokens)
            for rule in _parse_rules(css)
        )
        for order, (selectors, declarations, *uncertainty_flags) in enumerate(rules):
            for (tag, name, is_complex), declaration in product(
                _parse_selector_subjects(selectors), declarations
            ):
                self._add(
                    tag, name, declaration, is_complex or any(uncertainty_flags), order
                )

    def _add(
        self, tag: str, name: str, declaration: tuple, is_uncertain: bool, order: int
    ) -> None:
        prop, value, importance = declaration
        if is_uncertain and (prop, value) in _HIDING_DECLARATIONS:
            return
        specificity = name.startswith("#"), bool(name), bool(tag)
        winners = self._winners.setdefault((tag, name), {})
        candidate = is_uncertain, importance, specificity, order, value
        winners[prop] = max(winners.get(prop, ()), candidate)

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return an element's `display` if it is `none`, and its `visibility` if a rule sets it."""
        if not self._winners:
            return {}
        classes = (f".{name}" for name in attributes.get("class", "").split())
        keys = product(("", tag), ("", f"#{attributes.get('id', '')}", *classes))
        candidates = sorted(
            item for key in keys for item in self._winners.get(key, {}).items()
        )
        style = {prop: candidate[-1] for prop, candidate in candidates}
        return dict(style.items() & _SUPPORTED_DECLARATIONS)
