"""Split HTML into text blocks in one pass, without failing or slowing down on malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# Matches a comment, a declaration, or a tag with its attributes, to the end of input if unclosed.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by how they are parsed: raw text, hidden, void and block-level.
_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes".split()
}
_HIDDEN_ELEMENTS = set(
    "template svg canvas object audio video select button datalist".split()
)
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}

# Elements, and keywords in class, id and role attributes, that mark boilerplate or the article.
_BOILERPLATE_ELEMENTS = set("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())
# Names containing these words describe the page layout, not the element, e.g. "has-sidebar".
_LAYOUT_WORDS = set("has layout no with without".split())


class Context(NamedTuple):
    """Properties that a text node inherits from its ancestor elements.

    ``claim`` is the strength of the main-content signal: 3 for an article element, 2 for a main
    element, 1 for a class, id or role keyword. ``furniture`` marks boilerplate. ``framing`` marks
    a header or a form, which counts as boilerplate except for an article nested in it.
    """

    claim: int = 0
    furniture: bool = False
    framing: bool = False
    heading: bool = False
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: Context


def split_blocks(page: str) -> list[Block]:
    """Split a page's visible text at block tags, decoding entities and collapsing whitespace."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(page, pos):
        parser.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            parser.end_block()
        if tag == "br":
            parser.add_text(" ")
        elif closing:
            parser.close(tag)
        elif tag in _RAW_TEXT:
            pos = _RAW_TEXT[tag].search(page, pos).start()
        elif tag not in _VOID and not (
            tag in _HIDDEN_ELEMENTS and attributes.endswith("/")
        ):
            parser.open(tag, attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


@dataclass
class _BlockParser:
    blocks: list[Block] = field(default_factory=list)
    _pieces: list[tuple[str, Context]] = field(default_factory=list)
    # Stack of open elements: (tag, context inside it, innermost block tag including itself).
    _open: list[tuple[str, Context, str]] = field(
        default_factory=lambda: [("", Context(), "")]
    )
    _times_open: Counter = field(default_factory=Counter)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.close("p")
            while self._open[-1][2] in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open[-1][2])
        _, parent, block_tag = self._open[-1]
        context = _derive_child_context(
            parent, tag, _get_role_hint(attributes) if attributes else None
        )
        self._open.append((tag, context, tag if tag in _BLOCKS else block_tag))
        self._times_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        remaining = self._times_open[tag] - 1
        while self._times_open[tag] > remaining >= 0:
            self._times_open[self._open.pop()[0]] -= 1

    def add_text(self, text: str) -> None:
        context = self._open[-1][1]
        if text and not context.unseen:
            # Truncate numeric character references, as Python rejects integers with thousands of
            # digits. Eight digits are already outside the Unicode range.
            truncated = _LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text
            self._pieces.append((html.unescape(truncated), context))

    def end_block(self) -> None:
        if words := "".join(text for text, _ in self._pieces).split():
            sizes = [(len(text.strip()), context) for text, context in self._pieces]
            link_chars = sum(size for size, context in sizes if context.link)
            density = link_chars / sum(size for size, _ in sizes)
            self.blocks.append(
                Block(" ".join(words), len(words), density, max(sizes)[1])
            )
        self._pieces.clear()


@lru_cache(maxsize=4096)
def _derive_child_context(parent: Context, tag: str, hint: str | None) -> Context:
    if tag in ("html", "body"):
        return parent
    content_score = (
        3 if tag == "article" else 2 if tag == "main" else int(hint == "article")
    )
    # Treat an article nested in another article as a user comment.
    is_comment = content_score == parent.claim == 3
    is_boilerplate = is_comment or hint == "furniture" or tag in _BOILERPLATE_ELEMENTS
    is_header_or_form = tag == "form" or (parent.claim < 2 and "header" in (tag, hint))
    return Context(
        claim=max(parent.claim, content_score),
        furniture=is_boilerplate or (parent.furniture and tag != "main"),
        framing=is_header_or_form or (parent.framing and content_score < 2),
        heading=parent.heading or tag in _HEADINGS,
        link=parent.link or (tag == "a" and hint != "anchor"),
        unseen=parent.unseen or tag in _HIDDEN_ELEMENTS or hint == "hidden",
    )


def _get_role_hint(attributes: str) -> str | None:
    """Infer an element's role in the page from its attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").lower().replace(" ", "")
    if "hidden" in values or "display:none" in style or "visibility:hidden" in style:
        return "hidden"
    words = set()
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        name_words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not name_words & _LAYOUT_WORDS:
            words |= name_words
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    if "header" in words and not words & (_ARTICLE_WORDS - {"main"}):
        return "header"
    if words & _ARTICLE_WORDS:
        return "article"
    return None if "href" in values else "anchor"
