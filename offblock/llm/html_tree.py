"""A lenient HTML parser that handles implied end tags, raw text elements and visibility rules."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML and SVG standards.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs iframe noembed noframes noscript rp script style symbol template title video".split()
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
FOREIGN_TAGS = frozenset({"math", "svg"})
SVG_TEXT_TAGS = frozenset({"foreignobject", "text"})
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hr ol p pre table ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main menu nav option section summary tbody td tfoot th thead tr xmp""".split()
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
SCOPE_TAGS = CELLS | {"caption", "table", "template"}

# Wildcard that matches any tag in BLOCK_TAGS in the rules below.
ANY_BLOCK = "*"

# A start tag closes the innermost open element in the first set, unless one in the second set is nested deeper.
IMPLIED_END_TAGS = {
    "a": ({"a"}, {ANY_BLOCK}),
    "li": ({"li"}, SCOPE_TAGS | {"menu", "ol", "ul"}),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, {ANY_BLOCK})),
}
# The start tag of a table component closes all open elements inside its nearest allowed parent.
ALLOWED_PARENTS = {
    "tr": ROW_GROUPS | {"table", "template"},
    **dict.fromkeys(CELLS, ROW_GROUPS | {"table", "template", "tr"}),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, {"table", "template"}),
}
# End tags that also close any blocks nested in their element. Other end tags are ignored while such a block is open.
BLOCK_CLOSING_TAGS = (
    BLOCK_TAGS
    | NON_RENDERED_TAGS
    | FOREIGN_TAGS
    | SVG_TEXT_TAGS
    | {"button", "object", "optgroup", "select"}
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,}+)")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its attributes, child nodes (elements and text) and source offsets."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    start: int = 0
    end: int = 0

    def style(self, name: str) -> str | None:
        """Return the inline `display` or `visibility` value. `!important` takes precedence, then the last declaration."""
        declarations = _CSS_DECLARATION_PATTERN.findall(
            self.attributes.get("style", "").lower()
        )
        return {
            key: value
            for key, value, _ in sorted(declarations, key=lambda entry: bool(entry[2]))
        }.get(name)

    def is_displayed(self) -> bool:
        """Return whether the element is included in the layout. If not, its descendants are excluded too."""
        if self.name in NON_RENDERED_TAGS:
            return False
        if "style" in self.attributes and (display := self.style("display")):
            return display != "none"
        return "hidden" not in self.attributes and (
            self.name != "dialog" or "open" in self.attributes
        )

    def displayed_children(self) -> list["Element | str"]:
        """Return the text nodes and displayed child elements. A closed `details` element shows only its summary."""
        children = self.children
        if self.name == "details" and "open" not in self.attributes:
            children = [
                child
                for child in children
                if not isinstance(child, str) and child.name == "summary"
            ][:1]
        return [
            child
            for child in children
            if isinstance(child, str) or child.is_displayed()
        ]


class _OpenElementStack:
    """The open elements from the root to the current one, indexed by tag name so lookups never scan the stack."""

    def __init__(self, root: Element):
        self.path, self.position = [root], 0
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._ended_early: set[Element] = set()

    def nearest(self, names: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of `names`, or 0 if there is none."""
        return max(
            [depths[-1] for name in names if (depths := self._depths.get(name))],
            default=0,
        )

    def open(self, element: Element) -> None:
        self._depths[element.name].append(len(self.path))
        if element.name in BLOCK_TAGS:
            self._depths[ANY_BLOCK].append(len(self.path))
        self.path.append(element)

    def close_from(self, depth: int) -> None:
        while len(self.path) > depth or self.path[-1] in self._ended_early:
            element = self.path.pop()
            element.end = self.position
            self._depths[element.name].pop()
            if element.name in BLOCK_TAGS:
                self._depths[ANY_BLOCK].pop()

    def close(self, names: Iterable[str], scope_tags: Iterable[str]) -> None:
        if (depth := self.nearest(names)) and (
            depth == len(self.path) - 1 or depth >= self.nearest(scope_tags)
        ):
            self.close_from(depth)

    def end_tag(self, name: str) -> None:
        if name == self.path[-1].name:
            self.close_from(len(self.path) - 1)
        elif name in ALLOWED_PARENTS or name in ("table", "template"):
            self.close(
                [name], ["template"] if name == "template" else ["table", "template"]
            )
        elif name in BLOCK_CLOSING_TAGS:
            self.close(HEADING_TAGS if name in HEADING_TAGS else [name], SCOPE_TAGS)
        elif (depth := self.nearest([name])) > self.nearest([ANY_BLOCK, "template"]):
            self.close_from(depth)
        elif name in FORMATTING_TAGS and depth > self.nearest(SCOPE_TAGS):
            # The formatting element is misnested around a block, so defer closing it until that block closes.
            self._ended_early.add(self.path[depth])


def parse_html(page: str) -> Element:
    """Parse a page into an element tree in linear time. Accepts any input and any nesting depth."""
    body = Element("body")
    document_elements = {
        "html": Element("html", children=[body]),
        "head": Element("head"),
        "body": body,
    }
    stack = _OpenElementStack(body)
    for kind, value, attributes, stack.position in _tokenize(page):
        if kind == "text":
            stack.path[-1].children.append(value)
        elif value in document_elements:
            for attr_name, attr_value in attributes.items():
                document_elements[value].attributes.setdefault(attr_name, attr_value)
        elif kind == "end" and value != "br":
            stack.end_tag(value)
        else:
            if value in ALLOWED_PARENTS and (
                parent_depth := stack.nearest(ALLOWED_PARENTS[value])
            ):
                stack.close_from(parent_depth + 1)
            elif value in BLOCK_TAGS:
                stack.close(["p"], SCOPE_TAGS)
            if value in IMPLIED_END_TAGS:
                stack.close(*IMPLIED_END_TAGS[value])
            stack.path[-1].children.append(
                element := Element(value, attributes, start=stack.position)
            )
            if not (
                value in VOID_TAGS
                or (
                    kind == "self-closing"
                    and (value in FOREIGN_TAGS or stack.nearest(FOREIGN_TAGS))
                )
            ):
                stack.open(element)
    stack.close_from(1)
    return Element("", children=[document_elements["html"]])


def _tokenize(page: str) -> Iterator[tuple[str, str, dict[str, str], int]]:
    """Yield `(kind, value, attributes, end_offset)` for each token.

    `kind` is `text`, `start`, `self-closing` or `end`. Character references in text are decoded.
    """
    page = page.replace("\r\n", "\n").replace("\x00", "")
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield "text", _unescape_charrefs(
                page[position : match.start()]
            ), {}, match.start()
        position, (slash, name, raw_attributes) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            yield "end", name, {}, position
            continue
        attributes = {
            key.lower(): "".join(values)
            for key, *values in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        }
        is_self_closing = raw_attributes.endswith("/") and name not in RAW_TEXT_TAGS
        yield "self-closing" if is_self_closing else "start", name, attributes, position
        if name in RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(page, position)
            content = page[position : end_match.start()]
            position = end_match.end()
            yield "text", (
                _unescape_charrefs(content) if name == "textarea" else content
            ), {}, position
            yield "end", name, {}, position
    yield "text", _unescape_charrefs(page[position:]), {}, len(page)


def _unescape_charrefs(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to stay within Python's int conversion limit. Eight significant digits already exceed any code point.
    return unescape(
        _LONG_CHARREF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
