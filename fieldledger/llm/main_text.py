"""The main text of web pages, by a linear-chain conditional random field.

A page is the sequence of its leaf text blocks. Each block is main text or not; what
speaks for either is the elements around it, their class names and ids, and the shape of
its text. Neighbouring blocks tend to agree. Viterbi decoding finds the best sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import adam
from fieldledger.llm.html_blocks import Block, leaf_blocks
from fieldledger.llm.page_layouts import MARK, labelled_pages


def features(block: Block) -> set[str]:
    words = block.text.count(" ") + 1
    found = {f"in {word}" for own in block.around for word in own}
    found |= {f"words {min(words.bit_length(), 6)}", f"linked {round(3 * block.linked / len(block.text))}"}
    if block.around:
        found.add(f"tag {block.around[-1][0]}")
    if block.text[-1] in ".!?。:\"'”»…":
        found.add("sentence")
    if "©" in block.text:
        found.add("copyright")
    return found


@dataclass
class BlockModel:
    weights: dict[str, float]  # for main text, against the rest
    change: np.ndarray  # from one block's state (0 or 1) to the next's
    first: float

    def is_main(self, blocks: list[Block]) -> list[bool]:
        """The most probable states of a page's blocks, by Viterbi."""
        best, back = [0.0, self.first], []
        for k, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in features(block))
            if k:
                came = [int(best[1] + self.change[1, s] > best[0] + self.change[0, s]) for s in (0, 1)]
                best = [best[came[s]] + self.change[came[s], s] for s in (0, 1)]
                back.append(came)
            best[1] += own
        state = int(best[1] > best[0])
        states = [state] * bool(blocks)
        for came in reversed(back):
            state = came[state]
            states.append(state)
        return [bool(s) for s in reversed(states)]


def train(pages: list[str] | None = None, steps: int = 150) -> BlockModel:
    """Fit the model to pages whose main blocks begin with ``MARK``, by maximum likelihood."""
    parsed = [own for page in pages or labelled_pages() if (own := leaf_blocks(page))]
    marked = [[block.text.startswith(MARK) for block in page] for page in parsed]
    for page in parsed:
        for block in page:
            block.text = block.text.removeprefix(MARK) or "-"
    sets = [[features(block) for block in page] for page in parsed]
    seen = Counter(f for page in sets for own in page for f in own)
    names = sorted(f for f, n in seen.items() if n > 4)
    place = {f: i for i, f in enumerate(names)}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(names)), np.float32)
    y = np.zeros((len(parsed), longest), int)
    real = np.zeros((len(parsed), longest), bool)
    for i, page in enumerate(sets):
        real[i, :len(page)], y[i, :len(page)] = True, marked[i]
        for t, own in enumerate(page):
            x[i, t, [place[f] for f in own if f in place]] = 1
    x = x[real]
    pairs = real[:, 1:]

    def gradient(params: list[np.ndarray]) -> list[np.ndarray]:
        weights, change, first = params
        own = np.zeros((*y.shape, 2))
        own[real, 1] = x @ weights.astype(np.float32)
        own[:, 0, 1] += first
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            step = np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1])
            ahead[:, t] += np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = behind[:, t + 1] + own[:, t + 1]
            step = np.logaddexp(later[:, :1] + change[:, 0], later[:, 1:] + change[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        both = np.exp(ahead[:, :-1, :, None] + change + (own + behind)[:, 1:, None, :] - total[..., None, None])
        true = np.zeros_like(both)
        np.put_along_axis(true.reshape(*pairs.shape, 4), (2 * y[:, :-1] + y[:, 1:])[..., None], 1, axis=2)
        gap = (chance - y * real) / len(x)
        turn = ((both - true) * pairs[..., None, None]).sum(axis=(0, 1)) / len(x)
        return [gap[real].astype(np.float32) @ x + 1e-3 * weights, turn + 1e-3 * change, np.array(gap[:, 0].sum())]

    weights, change, first = adam(gradient, [np.zeros(len(names)), np.zeros((2, 2)), np.array(0.0)], steps, 0.1)
    return BlockModel(dict(zip(names, weights.tolist(), strict=True)), change, float(first))


def main_text(html: str, model: BlockModel) -> str:
    blocks = leaf_blocks(html)
    return "\n\n".join(block.text for block, kept in zip(blocks, model.is_main(blocks), strict=True) if kept)


def extract(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """The main text of every page: its blocks in page order, with an empty line between them.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty page,
    and one without main text, gives an empty text. Returns page_id, url, text and n_chars.
    """
    model = model or train()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                              "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string, n_chars long")
