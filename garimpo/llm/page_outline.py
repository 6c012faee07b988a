"""Parse an HTML page into text blocks and scored containers. Runs in linear time and tolerates malformed markup."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

import xxhash

# HTML tags grouped by layout role.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas label object select svg template video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS | _TEXT_BLOCK_TAGS
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, and keywords that indicate article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo cookie disqus footer gdpr
    masthead nav navbar newsletter pager pagination popup promo sidebar signup subscribe toolbar topbar""".split()
)
_ARTICLE_WORDS = frozenset(
    "article body content entry hentry main post story text".split()
)
# Ambiguous words indicate boilerplate only at the end of a name, optionally followed by UI component words. For
# example, "site-header" and "share-buttons" are boilerplate, but "share-price" and "related-work" are not.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert banner complementary consent cookies header menu modal navigation notice related replies reply
    respond responses share sharing social sponsor sponsored widget""".split()
)
_UI_COMPONENT_WORDS = """
    area articles author bar block body bottom box btn button buttons card col column container content form icon icons
    info inner item items left link links list logo media message meta news outer panel posts primary right secondary
    section slot stories text this thread title tools top unit wrap wrapper
""".split()
# A name containing one of these describes a state or a topic, as in "has-sidebar" and "category-social".
_MODIFIER_WORDS = frozenset("category closed free has no open tag with without".split())
_BOILERPLATE_SUFFIX_RE = re.compile(
    f" (?:{'|'.join(sorted(_BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS))})(?: ?(?:{'|'.join(_UI_COMPONENT_WORDS)}))*$"
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?: [^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z) )
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# The suffix starting at a name's first digit, as in post-1234 or css-9f3a, varies between pages.
_NUMERIC_SUFFIX_RE = re.compile(r"[-_]?[0-9].*")
_SELF_CLOSING_RE = re.compile(r"""(?:\A|[\s"'])/\Z""")
# No valid code point has eight digits, and Python refuses to parse integers with thousands of digits.
_LONG_CHARREF_RE = re.compile("&#([0-9]{8,})")

# A path prefix longer than this is replaced by its hash, which keeps distinct paths distinct.
_MAX_LITERAL_PATH_LENGTH = 200
# A container inherits this fraction of its child containers' prose, so it outscores them only by holding several.
_INHERITANCE_FACTOR = 0.7
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
# Score multiplier for prose inside boilerplate, and the length above which that prose is more than a short notice.
_FENCED_WEIGHT, _NOTICE_CHARS = 0.1, 200


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``fence`` is its nearest boilerplate ancestor-or-self, and ``home`` its nearest container.

    ``is_furniture`` flags boilerplate. ``may_wrap`` is set for forms and for boilerplate detected only by name, since
    either sometimes wraps a whole page.
    """

    tag: str
    parent: "Element | None" = None
    name: str = ""
    is_furniture: bool = False
    may_wrap: bool = False
    is_header: bool = False
    is_marked: bool = False
    has_headline: bool = False
    weight: float = 1.0
    links: int = 0
    linked_chars: int = 0
    chars: int = 0
    prose: float = 0.0
    digest: int = 0
    path: str = ""
    block: "Element | None" = None
    home: "Element | None" = None
    fence: "Element | None" = None

    def score(self) -> float:
        """Return the non-link text length, weighted by the container's markup and any enclosing boilerplate."""
        if self.fence is None:
            return self.prose * self.weight
        is_substantial = self.is_marked or self.prose > _NOTICE_CHARS
        is_eligible = (
            self.weight > 1
            and not self.is_furniture
            or self.fence.may_wrap
            and is_substantial
        )
        return self.prose * self.weight * _FENCED_WEIGHT * is_eligible


def _tokenize_name(name: str) -> list[str]:
    return [
        word.lower() for word in _NAME_WORD_RE.findall(_NUMERIC_SUFFIX_RE.sub("", name))
    ]


def _has_boilerplate_suffix(words: list[str]) -> bool:
    return bool(_BOILERPLATE_SUFFIX_RE.search(" ".join(["", *words])))


def _is_boilerplate_name(words: list[str]) -> bool:
    return _MODIFIER_WORDS.isdisjoint(words) and (
        not _BOILERPLATE_WORDS.isdisjoint(words) or _has_boilerplate_suffix(words)
    )


def _is_heading_anchor(tag: str, element_id: str) -> bool:
    """Return whether an id is just a heading anchor. Section ids are, unless clearly boilerplate ("user-comments")."""
    return (
        tag in _HEADING_TAGS
        or tag == "section"
        and not _has_boilerplate_suffix(_tokenize_name(element_id))
    )


def _apply_attributes(element: Element, raw_attrs: str) -> None:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    classes = attributes.get("class", "").split()
    ids = attributes.get("id", "").split()
    non_anchor_ids = (name for name in ids if not _is_heading_anchor(element.tag, name))
    semantic_names = attributes.get("role", ""), attributes.get("itemprop", "")
    names = list(
        filter(None, map(_tokenize_name, [*classes, *non_anchor_ids, *semantic_names]))
    )
    element.name = " ".join(classes or ids)
    # In class="post sponsored", the first name marks an article and the rest are only modifiers, so ignore them.
    if names and _ARTICLE_WORDS.issuperset(names[0]):
        element.is_marked, names = True, names[:1]
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(raw_attrs)
    ):
        element.is_furniture, element.may_wrap = True, False
    elif not element.is_furniture and element.tag != "main":
        element.is_furniture = element.may_wrap = any(map(_is_boilerplate_name, names))
    element.is_header |= any("header" in words for words in names)
    element.weight = (
        1.25 if any(_ARTICLE_WORDS.intersection(words) for words in names) else 1.0
    )


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        is_furniture=tag in _BOILERPLATE_TAGS,
        may_wrap=tag == "form",
        is_header=tag == "header",
    )
    if raw_attrs and (tag != "a" or "class" in raw_attrs):
        _apply_attributes(element, raw_attrs)
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.home = element if tag in _CONTAINER_TAGS else parent.home
    element.has_headline = tag in ("h1", "main")
    if tag in _CONTAINER_TAGS or element.name and tag in _BLOCK_TAGS:
        prefix = parent.home.path
        first_name = _NUMERIC_SUFFIX_RE.sub("", element.name.lower().partition(" ")[0])
        prefix = (
            prefix
            if len(prefix) <= _MAX_LITERAL_PATH_LENGTH
            else xxhash.xxh3_128_hexdigest(prefix.encode())
        )
        element.path = f"{prefix}/{tag}.{first_name}".strip("/.")
    if tag in ("article", "main"):
        element.is_marked, element.weight = True, 2.0 if tag == "article" else 1.3
    return element


def _is_article_continuation(
    outer: Element, outer_tags: list[str], inner: Element
) -> bool:
    """Return whether the rest of ``outer`` continues the article in ``inner``, based on the tags it contains."""
    lacks_headline = outer.has_headline and not inner.has_headline
    if (
        outer.is_marked
        and not inner.has_headline
        and _HEADING_TAGS.intersection(outer_tags[:1])
    ):
        return True
    if outer.tag == "article":
        return lacks_headline or inner.tag == "section" or "p" in outer_tags
    if inner.tag == "section" and not inner.is_marked:
        return (
            outer.is_marked
            and outer_tags.count("section") > 1
            or not {"h1", "h2", "p"}.isdisjoint(outer_tags)
        )
    return (
        bool(outer.tag)
        and lacks_headline
        and "h1" in outer_tags
        or outer.is_marked
        and "p" in outer_tags
    )


def _decoded(text: str) -> str:
    shortened = _LONG_CHARREF_RE.sub(
        lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text
    )
    return html.unescape(shortened)


class PageOutline:
    """A page's elements in document order, and its text blocks as lists of ``(text, element)``."""

    def __init__(self, page: str):
        root = Element("")
        root.block = root.home = root
        self.elements, self.blocks = [root], [[]]
        self._current, self._open = root, Counter()
        parts = _MARKUP_RE.split(page)
        after_break = False
        for text, closing, tag, raw_attrs in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
                after_break = after_break and text.isspace()
            if tag:
                tag = tag.lower()
                if (tag in _BLOCK_TAGS or tag == "br" and after_break) and self.blocks[
                    -1
                ]:
                    self.blocks.append([])
                if after_break := tag == "br":
                    self._add_text(" ")
                elif closing:
                    self._close(tag)
                else:
                    self._start(tag, raw_attrs)
        self._add_text(parts[-1])
        self._weigh()

    def _add_text(self, text: str) -> None:
        self.blocks[-1].append((text, self._current))
        size = len(text.strip())
        self._current.chars += size
        self._current.digest += xxhash.xxh3_64_intdigest(text.encode()) if size else 0
        if self._open["a"]:
            self._current.linked_chars += size
        else:
            self._current.prose += size

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in _VOID_TAGS:
            return
        element = _create_element(tag, raw_attrs, self._current)
        if not (element.is_furniture and _SELF_CLOSING_RE.search(raw_attrs)):
            self._current = element
            self.elements.append(element)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        target_count = self._open[tag] - 1
        while 0 <= target_count < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _weigh(self) -> None:
        """Aggregate text statistics bottom-up, flagging link lists as menus, then propagate boilerplate top-down."""
        total_prose = sum(element.prose for element in self.elements)
        for element in self.elements[:0:-1]:
            parent = element.parent
            if element.may_wrap and element.has_headline and not element.is_header:
                element.is_furniture = (
                    2 * (element.chars - element.linked_chars) <= total_prose
                )
            if (
                element.links >= _MENU_LINKS
                and element.linked_chars > _MENU_LINK_SHARE * element.chars
            ):
                element.is_furniture |= element.tag != "p" and element.weight == 1
            if not element.is_furniture:
                parent.links += element.links + (element.tag == "a")
                parent.linked_chars += element.linked_chars
                parent.chars += element.chars
                parent.digest += element.digest
                parent.has_headline |= element.has_headline
                parent.prose += element.prose * (
                    _INHERITANCE_FACTOR if element.home is element else 1
                )
        for element in self.elements[1:]:
            boilerplate = element.parent.fence
            # A headline is part of the article even when it is inside the article's header.
            if (
                element.tag == "h1"
                and boilerplate
                and boilerplate.is_header
                and boilerplate.parent.home.weight > 1
            ):
                boilerplate = boilerplate.parent.fence
            element.fence = element if element.is_furniture else boilerplate
        headlines = (
            element
            for element in self.elements
            if element.tag == "h1" and element.home.tag
        )
        for container in {
            headline.home
            for headline in headlines
            if headline.fence is headline.home.fence
        }:
            container.weight *= 1.5

    def _containers(self) -> list[Element]:
        return [
            node
            for node in self.elements
            if node.home is node and (node.may_wrap or not node.is_furniture)
        ]

    @cached_property
    def _article(self) -> Element:
        """The highest-scoring container, expanded to its ancestors for as long as they continue the article."""
        containers, tags_by_container = self._containers(), defaultdict(list)
        for element in self.elements[1:]:
            if element.chars and element.fence is element.parent.home.fence:
                tags_by_container[element.parent.home].append(element.tag)
        # If the markup marks an article, fall back to boilerplate only when that is all the article contains.
        marked = [node for node in containers if node.is_marked and node.fence is None]
        if any(node.prose or node.tag == "article" for node in marked):
            fallbacks = (
                () if any(node.prose for node in marked) else self._within(marked)
            )
            containers = [
                node for node in containers if node.fence is None or node in fallbacks
            ]
        best = outer = max(containers, key=Element.score)
        while (
            best.tag != "article"
            and outer.parent
            and (outer := outer.parent.home).fence is best.fence
        ):
            if outer.chars > best.chars:
                if not _is_article_continuation(outer, tags_by_container[outer], best):
                    break
                best = outer
        return best

    def _within(self, containers: Iterable[Element]) -> set[Element]:
        subtree = set(containers)
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _parts(
        self, article: Element, subtree: set[Element]
    ) -> dict[Element, tuple[str, int]]:
        content_nodes = (
            node
            for node in self.elements
            if node.path and node.chars and node.fence is article.fence
        )
        return {
            node: (node.path, node.digest % 2**63)
            for node in content_nodes
            if node.parent in subtree
        }

    def paths(self) -> list[str]:
        """Return the distinct normalised tag-class paths of the containers, including those without prose."""
        return list(dict.fromkeys(element.path for element in self._containers()))

    def ballot(self) -> dict[str, bool]:
        """Map each container's normalised tag-class path to whether it is the best. Empty if there is no prose."""
        best = self._article
        return (
            {path: path == best.path for path in self.paths()} if best.score() else {}
        )

    def parts(self) -> tuple[int, list[tuple[str, int]]]:
        """Return the best container's text digest, and the path and digest of each container and named block in it."""
        best = self._article
        parts = self._parts(best, self._within([best]))
        return best.digest % 2**63, sorted(
            {
                part
                for element, part in parts.items()
                if element.tag not in _HEADING_TAGS
            }
        )

    def main_text(
        self, paths: Iterable[str], excluded_parts: Collection[tuple[str, int]] = ()
    ) -> str:
        """Extract the text under the first path found in the page, falling back to the page's best container.

        ``excluded_parts`` (see ``parts``) are removed unless they make up at least half of that text, in which case
        they are taken to be the article itself.
        """
        containers = self._containers()
        matches = next(
            filter(
                None,
                ([node for node in containers if node.path == path] for path in paths),
            ),
            None,
        )
        best = max(matches, key=Element.score) if matches else self._article
        # An article split by adverts spans several containers with the same path and name.
        fragments = (
            [
                node
                for node in containers
                if (node.path, node.name) == (best.path, best.name)
            ]
            if best.name
            else [best]
        )
        subtree = self._within(fragments)
        full_text = self._text_of(subtree, best.fence)
        if not excluded_parts:
            return full_text
        subtree -= self._within(
            element
            for element, part in self._parts(best, subtree).items()
            if part in excluded_parts
        )
        trimmed_text = self._text_of(subtree, best.fence)
        return trimmed_text if 2 * len(trimmed_text) > len(full_text) else full_text

    def _text_of(self, elements: set[Element], boilerplate: Element | None) -> str:
        block_texts = (
            "".join(
                [
                    _decoded(text)
                    for text, node in block
                    if node.fence is boilerplate and node in elements
                ]
            )
            for block in self.blocks
        )
        return "\n\n".join(
            filter(None, (" ".join(text.split()) for text in block_texts))
        )
