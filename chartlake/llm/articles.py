"""Extract the main text of web pages by scoring their DOM trees.

Boilerplate is pruned first. Each remaining paragraph is scored by length and comma count, and the
score propagates to its ancestors with decreasing weight. Each element's score is then discounted by
its link density. The article consists of the top-scoring element, any siblings that score well or
look like paragraphs, and the prose between them regardless of length.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.chunks import map_texts
from chartlake.llm.markup import HEADINGS, Block, Element, parse

# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Class names and ids that indicate main content when matched exactly.
CONTENT_LABELS = {"article", "content", "entry", "main", "post", "story"}
# Body text tags. Their scores are credited to the enclosing container.
_PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption header".split()
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 2
_SIBLING_SCORE_RATIO = 0.2
_MENU_LINK_DENSITY = 0.5
_PROSE_LINK_DENSITY = _MENU_LINK_DENSITY / 2
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each page.

    Null HTML and boilerplate-only pages produce an empty string. Each page is parsed independently
    and in full, even if long, deeply nested or malformed, so null and duplicate ids have no effect.
    Ties go to the first container. Other columns are ignored. Empty input returns no rows.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        texts = [extract_main_text(html or "") for html in chunk["text"].to_pylist()]
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    html_df = pages.select(
        F.col("page_id").cast("long"), "url", F.col("html").alias("text")
    )
    return map_texts(html_df, extract_chunk, "page_id bigint, url string, text string")


def extract_main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse(html)
    _compute_text_stats(list(page.descendants()))
    for element in page.descendants():
        element.children = [
            child for child in element.children if not _is_boilerplate(child, page)
        ]
    elements = list(page.descendants())
    _compute_text_stats(elements)
    scores = _score_elements(elements)
    best = max(elements, key=scores.get)
    # Move up through wrappers that add no text to reach a level with candidate siblings.
    while (
        best.parent
        and best.parent.characters == best.characters
        and not _is_article(best)
    ):
        best = best.parent
    siblings = best.parent.children if best.parent else [best]
    indices = {
        i
        for i, node in enumerate(siblings)
        if node is best or _is_article_continuation(node, best, scores)
    }
    content_nodes = [
        siblings[i]
        for i in range(min(indices), max(indices) + 1)
        if i in indices
        or (_is_prose(siblings[i]) and _link_density(siblings[i]) < _PROSE_LINK_DENSITY)
    ]
    return "\n".join(
        block.text for node in content_nodes for block in _iter_content_blocks(node)
    )


def _compute_text_stats(elements: list[Element]) -> None:
    """Set each element's text length, link text length and headline flag, bottom-up."""
    for element in reversed(elements):
        element.characters = element.linked = 0
        element.has_headline = element.tag in ("h1", "main")
        for child in element.children:
            element.characters += child.characters
            element.linked += child.linked
            element.has_headline |= child.has_headline


def _is_boilerplate(node: Element | Block, page: Element) -> bool:
    if isinstance(node, Block) or node.tag in ("html", "body", "main", "h1"):
        return False
    labels = map(str.lower, _LABEL_WORD_PATTERN.findall(node.labels))
    if node.tag not in BOILERPLATE_TAGS and BOILERPLATE_WORDS.isdisjoint(labels):
        return False
    if node.has_headline and (_is_article(node) or _is_article(node.parent)):
        return False
    # A form or a div with class "content has-sidebar" may wrap the whole page.
    has_content = node.has_headline or not CONTENT_LABELS.isdisjoint(
        node.labels.split()
    )
    is_wrapper = (
        node.tag in ("form", "div", "article") and 2 * node.characters > page.characters
    )
    return not (has_content and is_wrapper)


def _score_elements(elements: list[Element]) -> dict[Element, float]:
    raw_scores = dict.fromkeys(elements, 0.0)
    containers = {}
    for element in elements:
        is_prose = _is_prose(element)
        ancestor = containers[element] = (
            containers[element.parent] if is_prose else element
        )
        score = sum(
            _score_block(child)
            for child in element.children
            if isinstance(child, Block)
        )
        for weight in _ANCESTOR_WEIGHTS if score else ():
            raw_scores[ancestor] += score * weight
            if (ancestor := ancestor.parent) is None:
                break
    return {
        element: score
        * (1 - _link_density(element))
        * _ARTICLE_BONUS ** _is_article(element)
        for element, score in raw_scores.items()
    }


def _score_block(block: Block) -> float:
    comma_count = sum(map(block.text.count, ",，、"))
    return 1 + comma_count + min(block.characters / 100, 3)


def _is_article_continuation(
    sibling: Element | Block, best: Element, scores: dict[Element, float]
) -> bool:
    """Return whether a sibling of the top-scoring element belongs to the same article."""
    if isinstance(sibling, Block) or sibling.tag in _PROSE_TAGS:
        if _link_density(sibling) >= _PROSE_LINK_DENSITY:
            return False
        return sibling.has_headline or (
            sibling.characters >= 80 and not _is_article(best)
        )
    same_tag_and_labels = (sibling.tag, sibling.labels) == (best.tag, best.labels)
    if same_tag_and_labels and (best.labels or best.tag == "section"):
        return _link_density(sibling) < _MENU_LINK_DENSITY
    return not _is_article(best) and scores[sibling] >= max(
        scores[best] * _SIBLING_SCORE_RATIO, 10
    )


def _iter_content_blocks(root: Element | Block) -> Iterator[Block]:
    """Yield the blocks under ``root`` in document order, skipping link-heavy lists and divs."""
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Block):
            yield node
        elif node is root or not _is_menu(node):
            stack.extend(reversed(node.children))


def _is_prose(node: Element | Block) -> bool:
    if isinstance(node, Block) or node.tag in _PROSE_TAGS:
        return True
    return node.tag == "div" and all(
        isinstance(child, Block) for child in node.children
    )


def _is_menu(element: Element) -> bool:
    return (
        element.tag in ("ul", "ol", "div")
        and _link_density(element) > _MENU_LINK_DENSITY
    )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main")


def _link_density(node: Element | Block) -> float:
    return node.linked / max(node.characters, 1)
