"""A light HTML tree for text extraction, and the alignment of two such trees."""

from __future__ import annotations

from html.parser import HTMLParser

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold readable page text.
SILENT = frozenset(
    "aside button canvas dialog footer form head iframe input label menu nav noscript object option script select style svg "
    "template textarea title".split())
#: Whole class names, ids and roles that mark page furniture. Names that content has too are left out: what a site repeats
#: under them is found by comparing its pages.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comment-list comments comments-area "
    "complementary consent contentinfo cookie cookie-banner cookie-notice cookies disqus footer login menu modal nav navbar navigation "
    "newsletter pager pagination popup promo related related-posts replies sharing sidebar site-footer social social-share sponsor "
    "sponsored subscribe toolbar".split())
#: The first of each on a page is its main content or title, so no element around it is furniture.
CONTENT = frozenset("article h1 main".split())
#: Titles of what follows. They recur on a site's pages without being part of its template.
TITLES = frozenset("caption dt h1 h2 h3 h4 h5 h6 summary th".split())
#: Blocks nested deeper are not aligned.
DEEPEST_ALIGNED = 200
#: A start tag of these ends an open element of the same kind in the same parent.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Node:
    """A block-level element: its kind, its parts in order (text and nodes) and whether it is page furniture."""

    __slots__ = ("tag", "silent", "parts")

    def __init__(self, tag: str, silent: bool = False):
        self.tag, self.silent, self.parts = tag, silent, []

    def children(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.awaited = set(CONTENT)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.open[-1][1].parts.append(" ")
            return
        self._end_implied(tag)
        marks = " ".join(v or k for k, v in attrs if k in ("class", "id", "role"))
        silent = tag in SILENT or any(k == "hidden" for k, _ in attrs) or not FURNITURE.isdisjoint(marks.lower().split())
        node = self.open[-1][1]
        if silent or tag in BLOCKS:
            inner = Node(tag, silent)
            node.parts.append(inner)
            node = inner
        self.open.append((tag, node))
        if tag in self.awaited:
            self.awaited.remove(tag)
            for _, around in self.open:
                # A form may hold the whole page; the other silent elements never do.
                if around.tag not in SILENT or around.tag == "form":
                    around.silent = False

    def _end_implied(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if tag in ENDS.get(name, ()):
                del self.open[i:]
                return
            if name in BLOCKS:
                return

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                del self.open[i:]
                return
            # Stray end tags of inline elements do not end the block around them.
            if name in BLOCKS and tag not in BLOCKS:
                return

    def parse_marked_section(self, i, report=1):
        # Browsers read "<![" and what follows it up to the next ">" as a comment.
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.open[-1][1].parts.append(data)


def parse(html: str) -> Node:
    """The block tree of a page; unclosed and misnested elements are closed where the next block begins."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def runs(node: Node) -> list[str | Node]:
    """A node's parts with neighbouring text joined, white space as single spaces and empty text left out."""
    out, text = [], []
    for part in [*node.parts, None]:
        if isinstance(part, str):
            text.append(part)
            continue
        own = " ".join("".join(text).split())
        text = []
        if own:
            out.append(own)
        if part is not None:
            out.append(part)
    return out


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes in the largest mapping of two trees that keeps order and parents (simple tree matching).

    Nodes more than ``DEEPEST_ALIGNED`` levels down have no pair.
    """
    sizes: dict[tuple[int, int], int] = {}
    choices: dict[tuple[int, int], list] = {}

    def match(x: Node, y: Node, depth: int = 0) -> int:
        if x.tag != y.tag or x.silent != y.silent:
            return 0
        key = (id(x), id(y))
        if key not in sizes:
            left, right = (x.children(), y.children()) if depth < DEEPEST_ALIGNED else ([], [])
            rows = [[0] * (len(right) + 1)]
            for u in left:
                above, row = rows[-1], [0]
                for j, v in enumerate(right):
                    row.append(max(above[j + 1], row[j], above[j] + match(u, v, depth + 1)))
                rows.append(row)
            sizes[key], choices[key] = 1 + rows[-1][-1], rows
        return sizes[key]

    if not match(a, b):
        return []
    pairs, todo = [], [(a, b)]
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        left, right, rows = x.children(), y.children(), choices[(id(x), id(y))]
        i, j = len(rows) - 1, len(rows[0]) - 1
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((left[i], right[j]))
    return pairs
