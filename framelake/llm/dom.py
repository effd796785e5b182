"""Parse a web page into a tree of layout elements and a list of text blocks.

Tags are found in a single linear scan. The standard library's parser is not used because it can
raise or take quadratic time on malformed pages.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")

# HTML elements grouped by layout behaviour.
_UNRENDERED = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style template textarea title".split()
}
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FLOW = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre "
    "summary".split()
)
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCKS = _FLOW | _CONTAINERS
_IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Prefixes of class names that describe the page rather than the element, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """A container, or a block with a class or id. Plain paragraphs belong to their container."""

    parent: "Element | None"
    label: str
    is_furniture: bool = False
    is_content: bool = False
    layout: list[str] = field(default_factory=list)
    children: "dict[str, list[Element]]" = field(default_factory=dict)

    @property
    def is_story(self) -> bool:
        """Whether this looks like a full article: an ``article`` tag, or a title with body text."""
        return not self.is_furniture and (
            self.label.startswith("article") or {"h1", "p"} <= set(self.layout)
        )


@dataclass(slots=True)
class TextBlock:
    element: Element
    text: str
    unlinked_share: float


class Page:
    """A parsed page. ``elements`` lists parents first, and ``blocks`` is in document order."""

    def __init__(self, markup: str) -> None:
        self.elements = [Element(None, "body")]
        self.blocks: list[TextBlock] = []
        # Stack of open tags, each with the element that owns its text, or None if it is hidden.
        self._open: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._owner = self.elements[0]
        self._linked_chars, self._in_link = 0, False

        position = 0
        while tag := _TAG.search(markup, position):
            self._add_text(markup[position : tag.start()])
            position = tag.end()
            name = (tag[2] or "").lower()
            if tag[1]:
                self._close(name)
            elif name in _UNRENDERED:
                position = _UNRENDERED[name].search(markup, position).end()
            elif name not in ("", "html", "head", "body"):
                self._start(name, tag[3])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if raw and (element := self._open[-1][1]):
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._owner = element
            if self._in_link and not self._open_tags["h1"]:
                self._linked_chars += len("".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(TextBlock(self._owner, text, 1 - link_density))
        self._pieces, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._open[-1][0] in _IMPLIED_ENDS.get(tag, ("p",)):
                self._pop()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID or (attributes.endswith("/") and tag not in _BLOCKS):
            return

        element = self._open[-1][1]
        if element:
            label_suffix, is_boilerplate, is_content = _classify_element(
                tag, attributes, element.is_content
            )
            is_container = tag in _CONTAINERS and not element.is_content
            if tag not in _BLOCKS:
                if not is_boilerplate:
                    return
                element = None
            elif label_suffix or is_boilerplate or is_content or is_container:
                element = self._child(
                    element, tag + label_suffix, is_boilerplate, is_content
                )
            else:
                element.layout.append(tag)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _child(
        self, parent: Element, label: str, is_boilerplate: bool, is_content: bool
    ) -> Element:
        """Add a child element. Same-label siblings are numbered, or merged inside main content."""
        label += "!" * is_boilerplate
        parent.layout.append(label)
        siblings = parent.children.setdefault(label, [])
        if not (siblings and parent.is_content):
            is_boilerplate |= parent.is_furniture
            is_content = (is_content or parent.is_content) and not is_boilerplate
            siblings.append(
                Element(parent, f"{label}[{len(siblings)}]", is_boilerplate, is_content)
            )
            self.elements.append(siblings[-1])
        return siblings[-1]

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if tag == "a" or tag in _CONTAINERS:
            self._in_link = False
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, within_content: bool
) -> tuple[str, bool, bool]:
    """Return an element's label suffix (digits removed), and its boilerplate and content flags."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    raw_names = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    names = sorted(set(re.sub(r"[0-9]+", "", raw_names).split()))
    split_names = (re.split(r"[-_]+", name) for name in names)
    words = {
        word
        for parts in split_names
        if parts[0] not in _MODIFIER_WORDS
        for word in parts
    }

    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if within_content:
        # An article's header contains its title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    is_boilerplate = is_hidden or (bool(boilerplate_markers) and not is_main)
    return (
        "".join(f".{name}" for name in names),
        is_boilerplate,
        is_main or tag == "article",
    )
