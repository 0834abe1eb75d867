"""Tokenize HTML into a flat list of tags and text runs, each annotated with its markup context."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT_TOKEN = "#words"
OTHER_TAG = "#other"

# HTML elements grouped by role: inline content, prose blocks and page layout.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rt ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 p pre".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside body caption center details dialog div fieldset footer form head header "
    "hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_KNOWN_TAGS = _BLOCK_TAGS | INLINE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Class name prefixes that describe a wrapper or a topic, as in "has-sidebar" and "tag-social".
_MODIFIERS = frozenset({"category", "has", "no", "tag", "with", "without"})
_LANDMARKS = {"main": 1, "article": 2, "articlebody": 2}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?:[\s/][^>]*+)?(?:>|\Z)|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")


class TokenContext(NamedTuple):
    """A token's markup context.

    `landmark` is 2 inside an article, 1 inside the main section and 0 otherwise. `furniture`
    flags boilerplate.
    """

    landmark: int = 0
    furniture: bool = False
    link: bool = False


class Token(NamedTuple):
    """A tag, or a run of decoded `text` if `name` is `TEXT_TOKEN`, at an `offset` in the page.

    `size` is the word count, or 1 for a tag. Tokens in the same `block` belong on one line.
    """

    offset: int
    name: str
    size: int
    text: str
    block: int
    place: TokenContext


def _extract_labels(attributes: str) -> set[str]:
    """Return an element's class, id, role and itemprop keywords, plus "#hidden" if it is hidden."""
    labels = set()
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key == "hidden":
            labels.add("#hidden")
        elif key in ("class", "id", "role", "itemprop"):
            for label in value.strip("\"'").split():
                parts = re.findall("[a-z]+", label)
                if len(parts) == 1 or parts and parts[0] not in _MODIFIERS:
                    labels.update([label, *set(parts) - set(_LANDMARKS)])
    return labels


@lru_cache(maxsize=256)
def _child_context(name: str, attributes: str, parent: TokenContext) -> TokenContext:
    """Return the context that an element's children inherit."""
    if name in ("html", "body"):
        return parent
    labels = _extract_labels(attributes) | {name}
    landmark = max(parent.landmark, *[_LANDMARKS.get(label, 0) for label in labels])
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or "#hidden" in labels
        or not labels.isdisjoint(_BOILERPLATE_KEYWORDS)
        # A header inside an article holds the headline, so it is not boilerplate.
        or ("header" in labels and parent.landmark < _LANDMARKS["article"])
    )
    # Reset at <main>: some pages are wrapped entirely in a form or an unclosed boilerplate element.
    is_boilerplate = name != "main" and (is_boilerplate or parent.furniture)
    return TokenContext(landmark, is_boilerplate, parent.link or name == "a")


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Python rejects integers with thousands of digits. Truncating to eight is safe, as the
        # value still exceeds the maximum code point.
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    return unescape(text)


class _OpenElementStack:
    """The currently open elements. An end tag also closes any elements still open inside it."""

    def __init__(self) -> None:
        self.place = TokenContext()
        self._stack: list[tuple[str, TokenContext]] = []
        self._counts: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
            if name == "li" and self._stack and self._stack[-1][0] == "li":
                self.close("li")
        self._stack.append((name, self.place))
        self._counts[name] += 1
        self.place = _child_context(name, attributes, self.place)

    def close(self, name: str) -> None:
        target_count = self._counts[name] - 1
        while self._counts[name] > target_count >= 0:
            closed_tag, self.place = self._stack.pop()
            self._counts[closed_tag] -= 1


def tokenize(html: str) -> list[Token]:
    """Return tokens in page order, skipping comments, scripts and styles. Accepts any string."""
    tokens, elements, block, offset = [], _OpenElementStack(), 0, 0

    def add_text(end: int) -> None:
        text = _decode_entities(html[offset:end])
        tokens.append(
            Token(offset, TEXT_TOKEN, len(text.split()), text, block, elements.place)
        )

    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            add_text(markup.start())
        offset = markup.end()
        _, is_end, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        block += name in _BLOCK_TAGS
        if not (
            is_end or name in _VOID_TAGS or attributes.endswith("/") and name != "a"
        ):
            elements.open(name, attributes)
        token_name = name if name in _KNOWN_TAGS else OTHER_TAG
        tokens.append(Token(markup.start(), token_name, 1, "", block, elements.place))
        if is_end:
            elements.close(name)
    if offset < len(html):
        add_text(len(html))
    return tokens
