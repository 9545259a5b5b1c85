"""Lenient single-pass HTML parser that splits a page into text blocks within a tree of containers."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

from txnrisk.llm.roles import ElementRole, classify_element

ROOT_ID = 0
ROOT_SELECTOR = "body"

# HTML tags grouped by structural role.
CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ITEM_TAGS = {"dd", "dt", "li", "td", "th", "tr"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | ITEM_TAGS
    | {
        "address",
        "aside",
        "blockquote",
        "caption",
        "details",
        "dialog",
        "dl",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "header",
        "hgroup",
        "hr",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "summary",
        "table",
        "ul",
    }
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
BOILERPLATE_TAGS = {
    "aside",
    "audio",
    "button",
    "dialog",
    "footer",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
    "video",
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])|Header")
_BYLINE_NAME_PATTERN = re.compile(r"byline|dateline|meta|author", re.IGNORECASE)
# Modifier classes describe a specific page or its state rather than the element's place in the layout.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|with|without|no|is|tag|category|author)[-_]|.*[-_](?:open|closed|enabled)$"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"\d\w*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags."""

    container: int
    text: str
    link_chars: int
    heading: str | None


class Container(NamedTuple):
    """An element that can hold blocks. `step` is its normalised selector under its parent, such as `div.post-#`."""

    parent: int
    step: str
    tag: str
    role: ElementRole


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state (its own or inherited) that applies to the text inside it."""

    tag: str
    container: int = ROOT_ID
    is_furniture: bool = False
    in_header: bool = False
    heading: str | None = None
    in_link: bool = False
    is_muted: bool = False
    inline_role: ElementRole = ElementRole.PLAIN


@dataclass
class Outline:
    """A page's blocks in document order, and its container tree.

    Siblings with the same selector are merged into one container. Parents have lower ids than their children.
    """

    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(
        default_factory=lambda: [
            Container(ROOT_ID, ROOT_SELECTOR, ROOT_SELECTOR, ElementRole.PLAIN)
        ]
    )
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def number_of(self, container: Container) -> int:
        """Return the container's id, registering the container if it is new."""
        container_id = self.numbers.setdefault(
            (container.parent, container.step), len(self.containers)
        )
        if container_id == len(self.containers):
            self.containers.append(container)
        return container_id

    def lineage(self, container_id: int) -> list[int]:
        """Return the ids of a container and its ancestors, ending with the root."""
        chain = [container_id]
        while chain[-1] != ROOT_ID:
            chain.append(self.containers[chain[-1]].parent)
        return chain

    def path(self, container_id: int) -> str:
        """Return the space-separated selector path from the root to a container."""
        return " ".join(
            self.containers[ancestor_id].step
            for ancestor_id in reversed(self.lineage(container_id))
        )

    def keys(self) -> list[str]:
        """Return a short hash of each container's path. The full paths combined can be far larger than the page."""
        keys = [""]
        for container in self.containers[1:]:
            keys.append(
                xxhash.xxh64_hexdigest(
                    f"{keys[container.parent]} {container.step}".encode(
                        errors="replace"
                    )
                )
            )
        return keys

    def find(self, path: str) -> int | None:
        """Return the id of the container at `path`, or None if there is none."""
        container_id = ROOT_ID
        for selector in path.split(" ")[1:]:
            container_id = self.numbers.get((container_id, selector))
        return container_id


def _parse_attributes(attributes: str) -> tuple[str, str, ElementRole, bool]:
    """Return an element's normalised classes (or id), its class/id/role names, its role, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _MODIFIER_CLASS_PATTERN.match(name)
    ]
    ids = values.get("id", "").split()
    names = [*classes, *ids, *values.get("role", "").split()]
    role = classify_element(names)
    # Siblings with the same label are merged, so the label must include any name that marks one as likely boilerplate.
    label_names = names if role >= ElementRole.LAYOUT else classes or ids
    label = "".join(
        sorted(
            {
                "." + _SERIAL_NUMBER_PATTERN.sub("#", name.lower())
                for name in label_names
            }
        )
    )
    return (
        label,
        " ".join(names),
        role,
        "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


class _OutlineParser:
    def __init__(self):
        self.outline = Outline()
        self._stack = [_OpenElement(ROOT_SELECTOR)]
        self._n_open = Counter()
        self._block_depths = [0]
        self._parts, self._link_chars = [], 0

    def text(self, raw: str) -> None:
        element = self._stack[-1]
        if not (element.is_furniture or element.is_muted):
            self._parts.append(unescape(raw))
            self._link_chars += len(self._parts[-1]) * element.in_link

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._stack[-1]
                self.outline.blocks.append(
                    Block(element.container, text, self._link_chars, element.heading)
                )
            self._parts, self._link_chars = [], 0

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants.

        An inline tag is only matched within the current block and the 32 innermost open elements.
        """
        if tag in BLOCK_TAGS:
            self.end_block()
        elif all(
            element.tag != tag
            for element in self._stack[
                max(self._block_depths[-1], len(self._stack) - 32) :
            ]
        ):
            return
        while self._n_open[tag]:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._block_depths.pop()
            if closed_tag == tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" or tag in BLOCK_TAGS:
            self.end_block()
            block_tag = self._stack[self._block_depths[-1]].tag
            if tag != "br" and (
                block_tag == "p" or tag in ITEM_TAGS and block_tag in ITEM_TAGS - {"tr"}
            ):
                self.close(block_tag)
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._stack))
        self._n_open[tag] += 1
        self._stack.append(self._entered(self._stack[-1], tag, attributes))

    def _entered(self, parent: _OpenElement, tag: str, attributes: str) -> _OpenElement:
        if parent.is_furniture and tag != "main":
            return _OpenElement(tag, parent.container, is_furniture=True)
        label, names, role, is_hidden = (
            _parse_attributes(attributes)
            if attributes
            else ("", "", ElementRole.PLAIN, False)
        )
        is_header = (
            tag == "header"
            or tag in CONTAINER_TAGS
            and bool(_HEADER_NAME_PATTERN.search(names))
        )
        if (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or tag == "header"
            and parent.container == ROOT_ID
        ):
            return _OpenElement(tag, parent.container, is_furniture=True)
        if tag not in BLOCK_TAGS:
            is_muted = parent.is_muted or role >= ElementRole.LAYOUT
            inline_role = max(role, parent.inline_role)
            in_link = parent.in_link or tag == "a"
            return _OpenElement(
                tag,
                parent.container,
                False,
                parent.in_header,
                parent.heading,
                in_link,
                is_muted,
                inline_role,
            )

        if tag == "form" or is_header and parent.container == ROOT_ID:
            role = max(role, ElementRole.LAYOUT)
            is_header = False
        if parent.inline_role > max(role, ElementRole.PART):
            role = parent.inline_role
            label = f"{label}.{parent.inline_role.name}"
        container_id = parent.container
        if tag not in HEADING_TAGS and (
            role >= ElementRole.LAYOUT
            or not is_header
            and (tag in CONTAINER_TAGS or label)
        ):
            container_id = self.outline.number_of(
                Container(container_id, tag + label, tag, role)
            )
        in_header = (parent.in_header or is_header) and tag not in ("article", "main")
        heading = parent.heading or (tag if tag in HEADING_TAGS else None)
        is_muted = (
            in_header
            and not heading
            and (tag != "p" or bool(_BYLINE_NAME_PATTERN.search(names)))
        )
        return _OpenElement(
            tag, container_id, False, in_header, heading, parent.in_link, is_muted
        )


def parse_outline(html: str | None) -> Outline:
    """Parse a page into an `Outline`. Unclosed and misnested tags are tolerated, and None is treated as an empty page.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles, comments, hidden
    elements and boilerplate tags are dropped. A header inside a container keeps only its headings and paragraphs.
    A class or id that suggests boilerplate does not remove a block; it only sets the container's role.
    """
    parser = _OutlineParser()
    position = 0
    html = html or ""
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.outline
