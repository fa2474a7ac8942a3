"""Parse an HTML page into text blocks, dropping elements whose markup indicates boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that end a text block, tags with no end tag, and tags that never contain article text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Class names and ids that mark the article (exact match).
ARTICLE_NAMES = frozenset(
    "article article-body article-content entry-content post-body post-content story-body".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

UNMARKED, MAIN, ARTICLE = range(3)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-social" describe an element's context, not its type.
_QUALIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")


class Block(NamedTuple):
    """A text block, its markup level (UNMARKED, MAIN or ARTICLE) and whether it is link-only."""

    text: str
    mark: int
    linked: bool


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    mark: int = UNMARKED
    furniture: bool = False


def _is_boilerplate(
    tag: str, attributes: dict[str, str], names: list[str], mark: int
) -> bool:
    type_names = (name for name in names if not _QUALIFIER_PATTERN.search(name))
    words = {
        word.lower() for name in type_names for word in _NAME_WORD_PATTERN.findall(name)
    }
    return (
        tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_KEYWORDS)
        or (mark < ARTICLE and (tag == "header" or "header" in words))
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


class _BlockParser(HTMLParser):
    def __init__(self, trust_marks: bool):
        super().__init__()
        self._trust_marks = trust_marks
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces = []
        self._mark = UNMARKED
        self._linked = True

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._mark, self._linked))
            self._pieces, self._mark, self._linked = [], UNMARKED, True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._stack[-1].block in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(self._stack[-1].block)
        if tag in VOID_TAGS or tag in ("html", "body"):
            return
        parent = self._stack[-1]
        _, block_tag, mark, in_boilerplate = parent
        attributes = {name: value or "" for name, value in attrs}
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        if "article" in (tag, attributes.get("role")) or not ARTICLE_NAMES.isdisjoint(
            names
        ):
            mark = ARTICLE
        elif "main" in (tag, attributes.get("role")):
            mark = max(mark, MAIN)
        in_boilerplate = in_boilerplate or _is_boilerplate(tag, attributes, names, mark)
        if tag == "main" or self._trust_marks and mark > parent.mark:
            in_boilerplate = False
        self._stack.append(
            _Element(tag, tag if tag in BLOCK_TAGS else block_tag, mark, in_boilerplate)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.furniture:
            self._pieces.append(data)
            self._mark = max(self._mark, element.mark)
            self._linked &= self._open["a"] > 0 or not any(map(str.isalnum, data))


def _parse_blocks(html: str, trust_marks: bool) -> list[Block]:
    parser = _BlockParser(trust_marks)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def extract_article_blocks(html: str) -> tuple[list[str], bool]:
    """Return a page's candidate article blocks and whether its markup identifies an article.

    If any blocks are marked as the article or, failing that, as the main content, only those are
    kept. Link-only blocks are dropped outside a marked article. An article nested in boilerplate,
    such as a form wrapping the whole page, is used only if no other blocks remain.
    """
    blocks = _parse_blocks(html, trust_marks=False) or _parse_blocks(
        html, trust_marks=True
    )
    max_mark = max((block.mark for block in blocks), default=UNMARKED)
    marked = max_mark == ARTICLE
    candidates = (block for block in blocks if block.mark == max_mark)
    return [block.text for block in candidates if marked or not block.linked], marked
