"""Flatten an HTML page into an *outline*, in which every element has an explicit end tag.

This is the only step that needs Python, because implied end tags depend on the stack of open
elements. An outline is a single string of nodes, each running from one ``<`` to the next. A literal
``<`` in the page is escaped as NUL::

    <(a 7;     start tag with a unique element ID            <.big red    class attribute
    <"Ver      text node                                     <@/f/1.pdf   href attribute
    <!         comment, script or style                      <)a 7;       end tag

Tags open and close as in a browser with scripting disabled. Unlike a browser, this parser leaves
misplaced table content in place and does not reopen unclosed inline tags in later blocks.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.entities import html5

# Element categories based on the HTML standard. The first three contain only text, not markup.
_HIDDEN_TAGS = ("script", "style", "template")
_RCDATA_TAGS = ("textarea", "title")
_TEXT_ONLY_TAGS = (*_HIDDEN_TAGS, *_RCDATA_TAGS, "iframe", "noembed", "noframes")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = {"caption", "object", "table", "td", "th"}
_NON_INLINE_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_TABLE_PARENTS = {
    **dict.fromkeys(("caption", "colgroup", "tbody", "tfoot", "thead"), {"table"}),
    "tr": {"table", "tbody", "tfoot", "thead"},
    **dict.fromkeys(("td", "th"), {"table", "tbody", "tfoot", "thead", "tr"}),
}
# Tag name -> (open elements it closes, scope boundaries that stop the search).
_CLOSED_BY_START_TAG = {
    "li": ({"li"}, _NON_INLINE_TAGS - {"address", "div", "p"}),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _NON_INLINE_TAGS - {"address", "div", "p"})
    ),
    "table": ({"table"}, _SCOPE_TAGS),
}
_CLOSED_BY_END_TAG = {
    **{name: ({name}, _SCOPE_TAGS) for name in _BLOCK_TAGS},
    **{name: ({name}, {"table"}) for name in ("table", *_TABLE_PARENTS)},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}
_IGNORED_END_TAGS = {"body", "html"}
_SPECIAL_TAGS = {
    *_CLOSED_BY_START_TAG,
    *_HEADING_TAGS,
    *_TABLE_PARENTS,
    *_TEXT_ONLY_TAGS,
    *_VOID_TAGS,
}
# A tag's implicit closing rules are no-ops when its direct parent is one of these.
_USUAL_PARENTS = {
    **dict.fromkeys(_HEADING_TAGS, _NON_INLINE_TAGS - _HEADING_TAGS),
    **dict.fromkeys(("td", "th"), {"tr"}),
    "tr": _TABLE_PARENTS["tr"],
    "li": {"ol", "ul"},
}

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_RAW_TEXT_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</{name}(?=[\s/>])[^>]*>?|\Z)"
    for name in _TEXT_ONLY_TAGS
)
_RAW_TEXT_TAG_PREFIX = "".join(
    f"[{''.join(name[index] for name in _TEXT_ONLY_TAGS)}]" for index in (0, 1)
)
_START_TAG = rf"(?={_RAW_TEXT_TAG_PREFIX})(?:{_RAW_TEXT_ELEMENT})|[a-z]{_ATTRIBUTES}>?"
_MARKUP = re.compile(rf"(<(?:/[^>]*>?|{_START_TAG}|{_COMMENT}|[!?][^>]*>?))", _FLAGS)
_PLAIN_LINK = re.compile(r'<a href="([^"&<]+)">')
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_NAMED_ENTITY = re.compile(r"&([a-z0-9]+)([;=]?)", _FLAGS)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")
# Per the HTML standard, a formatting element spanning more open blocks than this stays open.
_MAX_MISNESTED_BLOCKS = 7
# Scripts, comments and inline images are single tokens that can be far too large to cache.
_MAX_CACHED_TAG_LENGTH = 256


@dataclass(slots=True)
class _Tag:
    """A parsed HTML tag.

    ``nodes`` holds its serialized attributes, plus any text content if ``is_leaf`` is set.
    A tag that ``is_plain`` or is directly inside a ``usual_parent`` closes no other element,
    unless the conflicting element named by ``rival`` is open.
    """

    name: str
    is_end: bool = False
    nodes: str = ""
    is_leaf: bool = False
    closes_itself: bool = False
    is_plain: bool = False
    usual_parent: Collection[str] = ()
    rival: str = "p"


def build_outline(html: str) -> str:
    """Convert an HTML page to an outline. The most common tags are handled inline for speed."""
    builder = _OutlineBuilder()
    nodes = builder.nodes
    stack = builder.open
    depths = builder.depths
    normalized = (
        html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
    )
    tokens = iter([*_MARKUP.split(normalized.replace("\0", "")), ""])
    for text, markup in zip(tokens, tokens):
        tag = (
            _parse_tag_cached(markup)
            if len(markup) <= _MAX_CACHED_TAG_LENGTH
            else _parse_tag(markup)
        )
        if text:
            text = (_decode_entities(text) if "&" in text else text).replace("<", "\0")
            nodes.append((nodes.pop() if nodes[-1].startswith('<"') else '<"') + text)
        if tag is None:
            nodes.append("<!")
            continue
        name = tag.name
        if tag.is_end:
            if name != stack[-1][0].name or name in _IGNORED_END_TAGS:
                builder.end(name)
            else:
                depths[name].pop()
                nodes.append(f"<){name} {stack.pop()[1]};")
        elif (tag.is_plain or stack[-1][0].name in tag.usual_parent) and not depths[
            tag.rival
        ][-1]:
            depths[name].append(len(stack))
            stack.append((tag, element_id := len(nodes)))
            nodes.append(f"<({name} {element_id};{tag.nodes}")
        elif (
            tag.closes_itself
            and name in _TEXT_ONLY_TAGS
            and not builder.is_in_graphics()
        ):
            if text_element := _parse_tag(
                f"<{name}>{_consume_through_end_tag(tokens, name)}"
            ):
                builder.start(text_element)
            nodes.append("<!")
        else:
            builder.start(tag)
    builder.close_from(1)
    return "".join(nodes)


class _OutlineBuilder:
    """Accumulate outline nodes while tracking open elements.

    ``open`` is the stack of (tag, element ID) pairs. ``depths`` maps tag names to stack positions.
    """

    def __init__(self):
        self.nodes = [""]
        self.open = [(_Tag("#document"), 0)]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def start(self, tag: _Tag) -> None:
        name = tag.name
        if name in _CLOSED_BY_START_TAG:
            self._close(*_CLOSED_BY_START_TAG[name])
        if name in _BLOCK_TAGS:
            if self.depths["p"][-1]:
                self._close(("p",), _NON_INLINE_TAGS)
            if name in _HEADING_TAGS and self.open[-1][0].name in _HEADING_TAGS:
                self.close_from(len(self.open) - 1)
        elif name in _TABLE_PARENTS:
            if not self._close(_TABLE_PARENTS[name], (), inside=True):
                return
            if name in ("td", "th") and self.open[-1][0].name != "tr":
                self.start(_Tag("tr"))
        elif name == "a" and self.depths["a"][-1]:
            self.end("a")
        element_id = len(self.nodes)
        self.nodes.append(f"<({name} {element_id};{tag.nodes}")
        if tag.is_leaf or tag.closes_itself and self.is_in_graphics():
            self.nodes.append(f"<){name} {element_id};")
        else:
            self.depths[name].append(len(self.open))
            self.open.append((tag, element_id))

    def end(self, name: str) -> None:
        if name in _IGNORED_END_TAGS or self._close(
            *_CLOSED_BY_END_TAG.get(name, ((name,), _NON_INLINE_TAGS))
        ):
            return
        if name in ("br", "p"):
            self.start(_Tag("br", is_leaf=True))
        elif name in _FORMATTING_TAGS and (
            depth := self.depths[name][-1]
        ) > self._innermost(_SCOPE_TAGS):
            self._end_across_blocks(depth)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, element_id = self.open.pop()
            self.depths[tag.name].pop()
            self.nodes.append(f"<){tag.name} {element_id};")

    def is_in_graphics(self) -> bool:
        """Return whether an SVG or MathML element is open. Unlike HTML, they allow self-closing tags."""
        return self._innermost(("svg", "math")) > 0

    def _end_across_blocks(self, depth: int) -> None:
        """Close a misnested formatting element, as in HTML's adoption agency algorithm.

        Open blocks are moved out of the element, and each block's content so far is wrapped in a
        clone of it.
        """
        block_depths = (
            d
            for name in _BLOCK_TAGS
            for d in self.depths[name][-_MAX_MISNESTED_BLOCKS - 1 :]
        )
        if sum(d > depth for d in block_depths) > _MAX_MISNESTED_BLOCKS:
            return
        popped, (formatting_tag, _), end_tags = self.open[depth:], self.open[depth], ""
        del self.open[depth:]
        for tag, _ in popped:
            self.depths[tag.name].pop()
        for tag, element_id in popped:
            if tag.name in _BLOCK_TAGS:
                start_tag = f"<({tag.name} {element_id};{tag.nodes}"
                clone = f"{formatting_tag.name} {len(self.nodes)};"
                replacement = f"{end_tags}{start_tag}<({clone}{formatting_tag.nodes}"
                self.nodes[element_id], end_tags = (
                    self.nodes[element_id].replace(start_tag, replacement),
                    f"<){clone}",
                )
                self.nodes.append("")
                self.depths[tag.name].append(len(self.open))
                self.open.append((tag, element_id))
            else:
                end_tags = f"<){tag.name} {element_id};{end_tags}"
        self.nodes.append(end_tags)

    def _close(
        self, names: Iterable[str], boundaries: Iterable[str], inside: bool = False
    ) -> bool:
        """Close the innermost open element in ``names``, or only its descendants if ``inside``."""
        depth = len(self.open) - 1
        if (innermost := self.open[-1][0].name) not in names:
            if innermost in boundaries:
                return False
            if not (depth := self._innermost(names)) or depth < self._innermost(
                boundaries
            ):
                return False
        self.close_from(depth + inside)
        return True

    def _innermost(self, names: Iterable[str]) -> int:
        return max([0] + [self.depths[name][-1] for name in names])


@lru_cache(maxsize=4096)
def _parse_tag_cached(markup: str) -> _Tag | None:
    """Parse a tag, caching it across a worker's tasks since a site's pages repeat the same tags."""
    return _parse_tag(markup)


def _parse_tag(markup: str) -> _Tag | None:
    """Parse a markup token into a tag, or return None if it is not rendered."""
    if link_match := _PLAIN_LINK.match(markup):
        return _Tag("a", nodes=f"<@{link_match[1]}", is_plain=True, rival="a")
    if not (tag_match := _TAG.match(markup)):
        return None
    name = tag_match[2].lower().replace("<", "\0")
    is_self_closing = tag_match[3].endswith("/")
    if tag_match[1]:
        return _Tag(name, is_end=True)
    attributes: dict[str, str] = {}
    for key, *value in _ATTRIBUTE.findall(tag_match[3]):
        attributes.setdefault(key.lower(), _decode_attribute_value("".join(value)))
    node_values = {".": attributes.get("class"), "@": attributes.get("href")}
    if has_text := name in _TEXT_ONLY_TAGS and not is_self_closing:
        if name in _HIDDEN_TAGS:
            return None
        text = _end_tag_pattern(name).split(markup[tag_match.end() :])[0]
        node_values['"'] = _decode_entities(text) if name in _RCDATA_TAGS else text
    nodes = (
        "<" + marker + value.replace("<", "\0")
        for marker, value in node_values.items()
        if value
    )
    tag = _Tag(
        name, False, "".join(nodes), has_text or name in _VOID_TAGS, is_self_closing
    )
    if not is_self_closing:
        tag.is_plain, tag.usual_parent = name not in _SPECIAL_TAGS, _USUAL_PARENTS.get(
            name, ()
        )
        tag.rival = "a" if name == "a" else "p"
    return tag


def _end_tag_pattern(name: str) -> re.Pattern:
    return re.compile(rf"</{name}(?=[\s/>])", _FLAGS)


def _consume_through_end_tag(tokens: Iterable[str], name: str) -> str:
    consumed = []
    for token in tokens:
        consumed.append(token)
        if _end_tag_pattern(name).search(token):
            break
    return "".join(consumed)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating decimal references to eight significant digits.

    Eight digits are already outside the Unicode range, and Python rejects integer strings with
    thousands of digits.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _decode_attribute_value(value: str) -> str:
    """Decode entities in an attribute, preserving query parameters like ``&copy=1`` or ``&region``."""

    def escape_non_entity(match: re.Match) -> str:
        return match[0] if match[1] + match[2] in html5 else "&amp;" + match[0][1:]

    return (
        _decode_entities(_NAMED_ENTITY.sub(escape_non_entity, value))
        if "&" in value
        else value
    )
