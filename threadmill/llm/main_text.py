"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second pass gives
each short or ambiguous block the label of its nearest GOOD or BAD neighbour. Pages are processed independently, so the
job is a single scan with no shuffle.
"""

from collections.abc import Iterable, Set
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from threadmill.llm.columns import select_exact, sanitize_text
from threadmill.llm.html_blocks import TextBlock, extract_text_blocks

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or she that the they this to was we with you
    als am auch auf aus das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von war wie zu
    au avec ce dans de des du elle en est et il la le les ne nous ou par pas plus pour que qui se sont sur un une vous
    al como con de del el en es esta la las lo los más no o para pero por que se sin sobre son su sus un una y
    """.split())
SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2
MAX_LINK_DENSITY = 0.3
MAX_ARTICLE_LINK_DENSITY = 0.6


class Label(IntEnum):
    BAD, SHORT, NEARLY_GOOD, GOOD = range(4)


def classify_block(block: TextBlock, stop_words: Set[str]) -> Label:
    """Classify a block independently. Inside an article, low stop-word density gives NEARLY_GOOD instead of BAD."""
    in_article = block.context.article
    if block.context.furniture or block.link_density > (
        MAX_ARTICLE_LINK_DENSITY if in_article else MAX_LINK_DENSITY
    ):
        return Label.BAD
    if len(block.text) < SHORT_CHARS:
        return Label.SHORT
    words = block.text.lower().split()
    stop_word_density = sum(map(stop_words.__contains__, words)) / len(words)
    if stop_word_density >= MANY_STOP_WORDS and len(block.text) >= LONG_CHARS:
        return Label.GOOD
    return (
        Label.NEARLY_GOOD
        if stop_word_density >= FEW_STOP_WORDS or in_article
        else Label.BAD
    )


def _preceding_block_context(
    blocks: Iterable[TextBlock], labels: Iterable[Label], shared_depths: Iterable[int]
) -> list[tuple[int, bool]]:
    """For each block, return the ancestor count shared with the last GOOD or BAD block, and whether that one is GOOD.

    The page boundary counts as a BAD block. An article boundary counts as a GOOD block for blocks inside the article.
    """
    neighbours = []
    min_depth = 0
    is_good = False
    in_article = False
    for block, label, depth in zip(blocks, labels, shared_depths):
        if block.context.article != in_article:
            is_good = in_article = block.context.article
        min_depth = min(min_depth, depth)
        neighbours.append((min_depth, is_good))
        # Skip boilerplate inside an article, such as an ad or form, as it is no signal for the surrounding text.
        if label in (Label.GOOD, Label.BAD) and not (
            in_article and block.context.furniture
        ):
            min_depth = float("inf")
            is_good = label is Label.GOOD
    return neighbours


def classify_with_context(blocks: list[TextBlock], labels: list[Label]) -> list[bool]:
    """Return whether each block is part of the main text.

    When the two neighbours disagree, the closer one in the DOM tree takes precedence. If they are equally close, or the
    block is inside an article, one GOOD neighbour is enough, except for a short non-heading block outside an article.
    """
    shared_depths = [block.closeness for block in blocks] + [0]
    prev_neighbours = _preceding_block_context(blocks, labels, shared_depths)
    next_neighbours = _preceding_block_context(
        blocks[::-1], labels[::-1], shared_depths[::-1]
    )[::-1]

    def is_main_text(
        block: TextBlock,
        label: Label,
        preceding: tuple[int, bool],
        following: tuple[int, bool],
    ) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        if preceding[0] != following[0] and not block.context.article:
            return max(preceding, following)[1]
        if label is Label.NEARLY_GOOD or block.context.article:
            return preceding[1] or following[1]
        return following[1] and (preceding[1] or block.context.heading)

    return list(map(is_main_text, blocks, labels, prev_neighbours, next_neighbours))


def _normalize_block_context(blocks: list[TextBlock]) -> list[TextBlock]:
    """Mark forms as boilerplate unless they wrap the whole page, and fall back to ``main`` if there is no article."""
    contexts = [block.context for block in blocks if not block.context.furniture]
    all_in_form = all(context.form for context in contexts)
    has_article = any(context.article for context in contexts)
    for block in blocks:
        if (context := block.context).form and not all_in_form:
            block.context = context = context._replace(furniture=True)
        if context.main and not has_article:
            block.context = context._replace(article=True)
    return blocks


def extract_page_text(html: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Return the main text of a single page."""
    blocks = _normalize_block_context(extract_text_blocks(html))
    labels = [classify_block(block, stop_words) for block in blocks]
    best_inside, best_outside = (
        max(
            (
                label
                for block, label in zip(blocks, labels)
                if block.context.article == in_article
            ),
            default=Label.BAD,
        )
        for in_article in (True, False)
    )
    if (
        best_inside >= Label.NEARLY_GOOD
        or best_inside is Label.SHORT
        and best_outside is not Label.GOOD
    ):
        # The article markup looks reliable, so treat text outside it as boilerplate, such as notices or comments.
        labels = [
            label if block.context.article else Label.BAD
            for block, label in zip(blocks, labels)
        ]
    elif best_outside is Label.NEARLY_GOOD:
        # The page has no GOOD blocks, so fall back to the NEARLY_GOOD ones.
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]
    return " ".join(
        block.text
        for block, is_main in zip(blocks, classify_with_context(blocks, labels))
        if is_main
    )


def extract_main_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """Return each row's ``page_id``, ``url``, the main ``text`` extracted from ``html`` and its length, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Pages are
    parsed in full, however long or malformed. Null or empty HTML and pages with no main text produce an empty string.
    The id and URL are passed through, so rows with nulls and duplicate rows each produce an output row. A block exactly
    at a threshold gets the more favourable label. ``stop_words`` must be lowercase.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), stop_words) for html in html_batch],
            pa.string(),
        )

    text = arrow_udf(extract_batch, "string")(sanitize_text("html")).alias("text")
    extracted = select_exact(pages, "page_id", "url", "html").select(
        "page_id", "url", text
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
