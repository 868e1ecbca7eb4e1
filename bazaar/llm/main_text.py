"""Main text of web pages by two passes of rules over their blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaar.llm.html_blocks import Block, html_blocks
from bazaar.llm.words import chunks

# frequent words of English, French, German and Spanish
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his if in is it its more not of on one or "
    "she so that the their there they this to was we were which who will with would you "
    "au aux avec ce ces dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou par pas pour qu que "
    "qui sa se ses son sont sur un une vous "
    "aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit "
    "nach nicht noch oder sich sie sind so und von vor war wie wir zu zum zur "
    "al como con del el ella era es esta este ha hay las lo los más me mi muy no o para pero por se ser si sin su sus también "
    "todo una y ya".split()
)
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.1
SHORT = 80


# An element named like boilerplate is taken for the page's frame if it holds more than half of its text, and what is
# left without it has less than this part of that.
LEAST_LEFT = 0.05


def _stop_words(text: str) -> float:
    """The share of a text's words that are stop words."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?()\"'") in STOP_WORDS for word in words) / len(words)


def _decide(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text, or None where it's too short to tell.

    Stop words can't judge a page of which no block has enough: it's in another language, and its long blocks are taken. A block
    without any on a page whose language is known is left open."""
    verdicts: list[bool | None] = []
    shares: dict[int, float] = {}
    for block in blocks:
        if block.boilerplate or block.linked > MOST_LINKED * len(block.text):
            verdicts.append(False)
        elif len(block.text) < SHORT:
            verdicts.append(None)
        else:
            if not block.article:
                shares[len(verdicts)] = _stop_words(block.text)
            verdicts.append(True)
    poor = [place for place, share in shares.items() if share < LEAST_STOP_WORDS]
    if poor and (
        len(poor) < len(shares)
        or any(_stop_words(b.text) >= LEAST_STOP_WORDS for b, taken in zip(blocks, verdicts) if taken and b.article)
    ):
        for place in poor:
            verdicts[place] = False if shares[place] else None
    return verdicts


def _nearest(verdicts: list[bool | None], otherwise: bool) -> list[bool]:
    """For each place the nearest verdict. Of two equally near ones a good one wins; without any, it's ``otherwise``."""
    far = len(verdicts) + 1

    def look(order: range) -> dict[int, tuple[int, bool]]:
        found, away, last = {}, far, False
        for i in order:
            away, last = (0, verdicts[i]) if verdicts[i] is not None else (away + 1, last)
            found[i] = (away, bool(last))
        return found

    before, after = look(range(len(verdicts))), look(range(len(verdicts) - 1, -1, -1))
    nearest = []
    for i in range(len(verdicts)):
        (near, good), (other, also) = before[i], after[i]
        if min(near, other) > far:
            good = also = otherwise
        nearest.append(good if near < other else also if other < near else good or also)
    return nearest


def main_blocks(html: str) -> list[str]:
    """Texts of the blocks that make up a page's article.

    First, each block is judged by itself. Menus, footers, forms, adverts, comments and the like are
    left out where the markup names them, as are blocks that consist mostly of links. Other long blocks are
    taken if enough of their words are stop words, or if they lie in an article element. Second, short
    blocks left open take the verdict of the nearest decided block; between two equally near ones they are
    taken if either is.

    An article's edge parts neighbours: short blocks inside look at the article's own text only, and those
    outside at what is outside. Where nothing there is decided, those inside are taken, and those outside
    are if no article on the page has main text. Articles may be mere teasers, so text outside them counts as well.

    Some pages lie as a whole in a form, or in an element whose name sounds like a sidebar. Where next to nothing would be left
    without the element that holds most of the text, it's taken for the page's frame, and its blocks are judged like any others.
    """
    spared: frozenset[int] = frozenset()
    while True:
        blocks = html_blocks(html, spared)
        kept = _choose(blocks)
        held = Counter()
        for block in blocks:
            held[block.boilerplate] += len(block.text)
        total = held.total()
        held.pop(0, None)
        frame, size = max(held.items(), key=lambda item: item[1], default=(0, 0))
        if 2 * size <= total or sum(map(len, kept)) >= LEAST_LEFT * size:
            return kept
        spared |= {frame}


def _choose(blocks: list[Block]) -> list[str]:
    """The texts of main blocks, by the two passes."""
    verdicts = _decide(blocks)
    inside = [verdict if block.article and not block.boilerplate else None for block, verdict in zip(blocks, verdicts)]
    outside = [None if block.article else verdict for block, verdict in zip(blocks, verdicts)]
    near_inside, near_outside = _nearest(inside, True), _nearest(outside, True not in inside)
    return [
        block.text
        for block, verdict, within, around in zip(blocks, verdicts, near_inside, near_outside)
        if (verdict if verdict is not None else within if block.article else around)
    ]


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """For every row: its id and url, ``text`` and ``n_chars``.

    The text holds the blocks of ``main_blocks`` in page order, with an empty line between them.
    Null and empty pages give an empty text. A page of short blocks only is taken whole, but
    for those that the markup or their links rule out. Repeated rows are kept; an empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[2]):
                ids, urls, html = (column[part.start : part.stop] for column in batch.columns)
                texts = ["\n\n".join(main_blocks(page or "")) for page in html.to_pylist()]
                lengths = pa.array([len(text) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string()), lengths], names=schema.names)

    schema = T.StructType(
        [pages.schema[id_col], pages.schema[url_col], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )
    return pages.select(id_col, url_col, html_col).mapInArrow(extract, schema)
