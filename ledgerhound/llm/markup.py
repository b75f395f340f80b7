"""HTML parsing into text runs grouped by normalised tag-class path, with a content score per path."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# HTML void elements (no content), raw text elements, and inline elements.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    q ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | {cell: {"td", "th", "tr"} for cell in ("td", "th")}
# Elements that can contain the main content.
CONTAINER_TAGS = set("article body center div html main section td".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Tags and keywords that indicate an article, and prefixes of modifier classes that only describe state.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_KEYWORDS = set("article content entry main post story".split())
MODIFIER_KEYWORDS = set("category has is no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <({"|".join(RAW_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <[!?][^>]*+>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PARENT_SCORE_DECAY = 0.95
_ARTICLE_BONUS = 2.0
_BOILERPLATE_WEIGHT = 0.05


@dataclass(slots=True, eq=False)
class Node:
    """A tree node representing all elements of a page that share a normalised path."""

    parent: "Node | None" = None
    step: str = ""
    tag: str = "html"
    furniture: bool = False
    article: bool = False
    in_furniture: bool = False
    in_link: bool = False
    children: dict[str, "Node"] = field(default_factory=dict)
    prose: float = 0
    link_text: float = 0
    links: int = 0

    def child(self, tag: str, attributes: str) -> "Node":
        """Get or create a child node. Digits in classes and ids are dropped: post-17 becomes post."""
        step = tag
        is_boilerplate = tag in BOILERPLATE_TAGS
        is_article = tag in ARTICLE_TAGS
        if attributes and tag not in ("html", "body"):
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_RE.findall(attributes)
            }
            names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
            names = [
                [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
            ]
            names = [
                name
                for name in names
                if name and MODIFIER_KEYWORDS.isdisjoint(name[:-1])
            ]
            words = {word for name in names for word in name}
            is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(
                attrs.get("style", "")
            )
            has_boilerplate_hint = (
                attrs.get("role") in BOILERPLATE_ROLES or words & BOILERPLATE_KEYWORDS
            )
            is_boilerplate = bool(
                is_boilerplate or is_hidden or has_boilerplate_hint and tag != "main"
            )
            is_article = bool(
                is_article or attrs.get("role") == "main" or words & ARTICLE_KEYWORDS
            )
            step = ".".join([tag, *sorted({"-".join(name) for name in names})])
        step += "!" * is_boilerplate
        if step not in self.children:
            inherited_flags = (
                self.in_furniture or is_boilerplate,
                self.in_link or tag == "a",
            )
            self.children[step] = Node(
                self, step, tag, is_boilerplate, is_article, *inherited_flags
            )
        return self.children[step]

    @property
    def path(self) -> str:
        """The normalised path from the root, e.g. ``/html/body/div.content``."""
        steps, node = [], self
        while node:
            steps.append(node.step)
            node = node.parent
        return "/".join(reversed(steps))

    @property
    def is_menu(self) -> bool:
        """Whether this is a block element with several links and high link density."""
        is_block = self.tag in CONTAINER_TAGS or self.tag in ("ul", "ol", "table")
        return is_block and self.links >= 3 and self.link_text > 4 * self.prose

    def descendants(self, predicate=lambda node: True) -> list["Node"]:
        """Return this node and its descendants breadth-first, pruning those that fail ``predicate``."""
        nodes = [self]
        for node in nodes:
            nodes += filter(predicate, node.children.values())
        return nodes


def _iter_text_runs(html: str, root: Node) -> Iterator[tuple[Node | None, str]]:
    """Yield ``(node, text)`` for each text run, and ``(None, " ")`` at each block boundary."""
    node, open_tags = root, Counter()

    def close_tag(tag: str) -> Node:
        current = node
        while current.tag != tag:
            open_tags[current.tag] -= 1
            current = current.parent
        open_tags[tag] -= 1
        return current.parent

    for token in _TOKEN_RE.finditer(html):
        text, _, closing, tag, attributes, bracket = token.groups()
        if text or bracket:
            yield node, text or bracket
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE_TAGS:
            yield None, " "
        if closing:
            node = close_tag(tag) if open_tags[tag] else node
        elif (
            tag not in VOID_TAGS
            and tag != "head"
            and not attributes.endswith(('"/', "'/", " /"))
        ):
            if open_tags["p"] and tag not in INLINE_TAGS:
                node = close_tag("p")
            while tag in IMPLICITLY_CLOSED_BY.get(node.tag, ()):
                node = close_tag(node.tag)
            node = node.child(tag, attributes)
            node.links += tag == "a"
            open_tags[tag] += 1


class Page:
    """A parsed HTML page. Accepts any string and tolerates unclosed or unmatched tags."""

    def __init__(self, html: str):
        self._root = Node()
        self._runs = list(_iter_text_runs(html, self._root))
        for node, text in self._runs:
            if node and node.in_link:
                node.link_text += len(text.strip())
            elif node:
                node.prose += len(text.strip())
        self._nodes = self._root.descendants()
        for node in reversed(self._nodes[1:]):
            if not node.furniture:
                decay = _PARENT_SCORE_DECAY if node.tag in CONTAINER_TAGS else 1
                node.parent.prose += decay * node.prose
                node.parent.link_text += node.link_text
                node.parent.links += node.links

    @staticmethod
    def _score(node: Node) -> float:
        """Score non-link text length, discounted by link density. Wrappers score just below their content."""
        if node.tag not in CONTAINER_TAGS or node.furniture or not node.prose:
            return 0
        score = node.prose**2 / (node.prose + node.link_text)
        if node.in_furniture:
            return score * _BOILERPLATE_WEIGHT * node.article
        return score * (_ARTICLE_BONUS if node.article else 1)

    def best_container(self) -> Node | None:
        """Return the highest-scoring container (the outermost on ties), or None if all score zero."""
        best = max(self._nodes, key=self._score)
        return best if self._score(best) else None

    def find(self, path: str) -> Node | None:
        """Return the node at ``path``, or None if it does not exist."""
        node = self._root
        for step in path.split("/")[1:]:
            node = node and node.children.get(step)
        return node

    def text(self, container: Node) -> str:
        """Return a container's text in document order, excluding nested boilerplate and menus."""
        included = {
            None,
            *container.descendants(lambda node: not (node.furniture or node.is_menu)),
        }
        return " ".join(
            "".join(
                unescape(text) for node, text in self._runs if node in included
            ).split()
        )
