"""Parse possibly malformed HTML into a tree of block elements and text blocks."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag groups: headings, block-level tags, tags with no visible page text, void tags (no end
# tag), and tags that are implicitly closed by another start tag.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}


@dataclass(eq=False)
class Block:
    """The text between two block boundaries, with its total and link character counts."""

    text: str
    characters: int
    linked: int
    has_headline: bool = False


@dataclass(eq=False, repr=False)
class Element:
    """A block element with subtree statistics. ``labels`` holds its class, id and role."""

    tag: str
    labels: str = ""
    parent: "Element | None" = None
    children: "list[Element | Block]" = field(default_factory=list)
    characters: int = 0
    linked: int = 0
    has_headline: bool = False

    def descendants(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order, without recursion."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += [
                child for child in element.children[::-1] if isinstance(child, Element)
            ]


def parse(html: str) -> Element:
    """Parse a page's visible content, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, whereas HTMLParser may raise an error.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Element("")
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        attr_map = {name: value or "" for name, value in attributes}
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        while tag in _CLOSED_BY.get(self.current.tag, ()):
            self._leave()
        if tag in _VOID_TAGS:
            return
        style = attr_map.get("style", "").replace(" ", "")
        if tag in _HIDDEN_TAGS or "hidden" in attr_map or "display:none" in style:
            # Collect hidden content in a detached element so the surrounding text block can resume.
            self._enter(
                _HiddenElement(
                    tag, parent=self.current, around=(self.pieces, self.linked)
                )
            )
            self.pieces, self.linked = [], 0
        elif tag in _BLOCK_TAGS:
            labels = " ".join(
                attr_map[name] for name in ("class", "id", "role") if name in attr_map
            )
            self._enter(Element(tag, labels, self.current))
            self.current.parent.children.append(self.current)
        elif tag == "a":
            self.in_link = "href" in attr_map

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.in_link:
            self.linked += len(data.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.current.children.append(
                    Block(text, len(text), min(self.linked, len(text)))
                )
            self.pieces, self.linked = [], 0

    def _enter(self, element: Element) -> None:
        self.current = element
        self.open_tags[element.tag] += 1

    def _leave(self) -> str:
        self.end_block()
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        if isinstance(closed, _HiddenElement):
            self.pieces, self.linked = closed.around
        elif closed.tag in ("li", "p", "nav"):
            self.in_link = False
        return closed.tag


@dataclass(eq=False, repr=False)
class _HiddenElement(Element):
    """A non-rendered element. ``around`` saves the enclosing block's text buffer and link length."""

    around: tuple[list[str], int] = ((), 0)
