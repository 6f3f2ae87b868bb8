"""Main text of web pages, found by a linear-chain conditional random field over their text blocks.

Each block is described by the elements around it, the names these carry, and its text. The field weighs these
features together with how likely main text follows main text, is trained on labelled pages by maximum conditional
likelihood, and labels all blocks of a page at once by the best path (Viterbi).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.llm.page_blocks import Block, Element, page_blocks
from omoplift.llm.tables import prepare


def inherited_features(element: Element) -> list[str]:
    """Names of the features that an element adds for all text in it, however deep."""
    return [f"in:{element.tag}"] * element.new_tag + [f"name:{w}" for w in element.new_words]


def nearby_features(element: Element | None) -> set[str]:
    """Names of the features of text whose innermost element this is, besides the inherited ones."""
    if element is None:
        return {"always"}
    words = element.words + (element.outer.words if element.outer else ())
    return {"always", f"within:{element.tag}"} | {f"near:{w}" for w in words}


def context_features(element: Element | None) -> set[str]:
    """Names of all features that come from the elements around a block."""
    names = nearby_features(element)
    while element:
        names.update(inherited_features(element))
        element = element.outer
    return names


def text_features(block: Block) -> tuple[str, ...]:
    """Names of the features that come from the text of a block."""
    text = block.text
    return (f"length:{min(8, len(text).bit_length())}", f"linked:{round(4 * block.linked)}",
            f"ends:{text[-1] in '.!?:'}", f"sign:{text[0] in '©|»›'}")


@dataclass(frozen=True)
class BlockField:
    """`weights` favour main text for each feature; `moves[a, b]` is the weight of label b after label a."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, blocks: list[Block]) -> np.ndarray:
        weigh = lambda names: sum(self.weights[self.features[f]] for f in names if f in self.features)
        inherited: dict[Element | None, float] = {None: 0.0}
        contexts = {}
        for around in dict.fromkeys(b.around for b in blocks):
            # Elements whose own holder has been weighed before need no look further out.
            path, element = [], around
            while element not in inherited:
                path.append(element)
                element = element.outer
            for element in reversed(path):
                inherited[element] = inherited[element.outer] + weigh(inherited_features(element))
            contexts[around] = inherited[around] + weigh(nearby_features(around))
        texts = {names: weigh(names) for names in set(map(text_features, blocks))}
        return np.array([contexts[b.around] + texts[text_features(b)] for b in blocks])

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks together; True for main text."""
        if not blocks:
            return []
        (aa, ab), (ba, bb) = self.moves.tolist()
        no, yes, back = 0.0, 0.0, []
        for at, score in enumerate(self.evidence(blocks).tolist()):
            if at:
                from_yes = (no + aa < yes + ba, no + ab < yes + bb)
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb)
                back.append(from_yes)
            yes += score
        labels = [yes > no]
        for from_yes in reversed(back):
            labels.append(from_yes[labels[-1]])
        return labels[::-1]


def train(pages: list[str], penalty: float = 0.3, steps: int = 120, rate: float = 0.2) -> BlockField:
    """Fit to pages whose elements say data-main="yes" or "no"; blocks that no such element holds count as "no"."""
    documents = [blocks for blocks in map(page_blocks, pages) if blocks]
    features: dict[str, int] = {}
    longest, count = max(map(len, documents)), len(documents)
    truth, there = np.zeros((count, longest)), np.zeros((count, longest), dtype=bool)
    cells, columns = [], []
    for page, blocks in enumerate(documents):
        for at, block in enumerate(blocks):
            truth[page, at], there[page, at] = bool(block.main), True
            own = [features.setdefault(f, len(features)) for f in (*sorted(context_features(block.around)), *text_features(block))]
            cells += [page * longest + at] * len(own)
            columns += own
    cells, columns = np.array(cells), np.array(columns)
    both = there[:, 1:]
    seen_moves = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    values = np.zeros(len(features) + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        evidence = np.bincount(cells, weights=weights[columns], minlength=count * longest).reshape(count, longest)
        main, pairs = _marginals(evidence, moves, there)
        residual = np.where(there, truth - main, 0.0).ravel()
        slope = np.concatenate((np.bincount(columns, weights=residual[cells], minlength=len(features)),
                                (seen_moves - pairs).ravel())) - penalty * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return BlockField(features, values[:-4], values[-4:].reshape(2, 2))


def _marginals(evidence: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text per block, and expected moves between labels, by the forward-backward algorithm."""
    count, longest = evidence.shape
    score = np.stack((np.zeros_like(evidence), evidence), axis=2)
    ahead, behind = np.zeros((count, longest, 2)), np.zeros((count, longest, 2))
    ahead[:, 0] = score[:, 0]
    for at in range(1, longest):
        ahead[:, at] = score[:, at] + np.logaddexp(ahead[:, at - 1, :1] + moves[0], ahead[:, at - 1, 1:] + moves[1])
    for at in range(longest - 2, -1, -1):
        after = score[:, at + 1] + behind[:, at + 1]
        both = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        behind[:, at] = np.where(there[:, at + 1, None], both, 0.0)
    total = ahead + behind
    whole = np.logaddexp(total[:, :, 0], total[:, :, 1])
    main = np.exp(total[:, :, 1] - whole)
    pair = (ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :]) - whole[:, :1, None, None]
    return main, np.where(there[:, 1:, None, None], np.exp(np.minimum(pair, 0.0)), 0.0).sum(axis=(0, 1))


def extract_main_text(pages: DataFrame, model: BlockField, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add `text_col`: the main blocks of each page in page order, joined by one space; empty if there are none.

    The whole page is read; null counts as empty. A column already named `text_col` is replaced.
    """

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        texts = []
        for blocks in map(page_blocks, pages):
            texts.append(" ".join(b.text for b, main in zip(blocks, model.label(blocks), strict=True) if main))
        return pd.Series(texts, dtype=object)

    return pages.withColumn(text_col, main_text(F.col(html_col).cast("string")))
