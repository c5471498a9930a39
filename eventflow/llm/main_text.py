"""Extract the main text of web pages with a recurrent block labeller.

A page is the sequence of its text blocks.  Each block becomes a vector of its
hashed tag path, hashed words and a few measures; a bidirectional LSTM in numpy
reads the whole sequence both ways and labels every block as main text or not.
The model is trained here, on pages composed from parts whose role is known.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.llm.blocks import Block, blocks_of
from eventflow.llm.common import read

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 256, 12
SIZE = PATH_SIZE + WORD_SIZE + 4
WORD_WEIGHT = 4.0
_WORD = re.compile(r"\w+|©")
#: Pages composed for training, and passes over them.
TRAINING_PAGES, PASSES = 1200, 8

#: Elements that hold main text, and elements that hold everything else on a page.
MAIN = [
    "article", "main", "div content", "div post body", "section entry", "div article text", "div story",
    "div main", "main content", "article post", "div page content", "section", "div",
]
OTHER = [
    "nav", "header", "footer", "aside", "div menu", "div nav", "div navbar", "ul menu", "div sidebar", "div ad", "div ads",
    "div advert", "div banner", "div sponsored", "div promo", "div cookie notice", "div notice", "div consent", "form",
    "div newsletter", "section comments", "div comments", "ol comment list", "div comment", "div reader comments",
    "div related", "div share", "div social", "div breadcrumb", "div header", "div footer", "div copyright", "div login",
    "aside sidebar", "div widget", "div popup", "div disclaimer", "div alert", "div search", "div pagination",
    "div advertisement", "div ad slot", "div cookie banner", "div privacy", "div replies", "div discussion", "div subscribe",
    "div recommended", "div partner", "div top bar",
]

#: Wording of what stands beside articles: notices, adverts, comments, legal lines, forms, links to other pages.
SIDE_TEXTS = [
    "we use cookies on this website to improve your experience accept all cookies or manage your settings consent "
    "to our partners see the privacy policy for more by continuing to browse this site you agree to our use of cookies",
    "buy now and save big sale this week only free shipping on your order shop today limited offer half price deal "
    "get your discount advertisement sponsored best prices order online save money new customers only while stocks last",
    "great article thanks for sharing i agree with you reply posted by a reader comment says i love this i was there "
    "thank you so much for this report likes log in to comment i think you are wrong my friend wrote ago reply",
    "© copyright © all rights reserved terms of use privacy policy contact us about us imprint no part of this site may be "
    "reproduced without permission registered trademark ltd inc legal notice this page is for information only disclaimer",
    "subscribe to our newsletter enter your email address sign up for free get the latest news in your inbox every "
    "morning log in register create an account forgot your password unsubscribe at any time become a member",
    "related articles read more most popular you may also like share this story on social media follow us next page "
    "previous page back to top see also more from this author recommended for you trending now",
]
COMMON = "the of and to a in that it is was for on with as at by from but they had his her which were been their one after when two who".split()


def compose(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A page's blocks and whether each is main text.

    Side content is told by its elements' names, its wording, or both.  All other
    words are common ones or random letters.
    """

    def words(low: int, high: int, side: str = "") -> str:
        made = [
            rng.choice(COMMON) if rng.random() < 0.3 else "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9)))
            for _ in range(rng.randint(low, high))
        ]
        if side:
            told = side.split()
            for _ in range(rng.randint(1, 3)):
                start = rng.randrange(len(told) - 4)
                made += told[start : start + rng.randint(4, 10)]
        return " ".join(made).capitalize() + rng.choice([".", ".", ""])

    def neutral() -> str:
        return rng.choice(["div", "div", "section", "p"])

    blocks: list[Block] = []
    labels: list[bool] = []
    outer = ("html", "body", *rng.choice([(), (), ("div",), ("div wrapper",), ("div page", "div container")]))

    def add(path: tuple[str, ...], text: str, label: bool, linked: bool = False) -> None:
        blocks.append(Block(text, path, len(text) if linked else 0))
        labels.append(label)

    def other(around: tuple[str, ...]) -> None:
        if rng.random() < 0.4:
            holder, told = (*around, neutral()), rng.choice(SIDE_TEXTS)
            for _ in range(rng.randint(1, 2)):
                add((*holder, *rng.choice([(), ("p",), ("div",), ("span",)])), words(0, 4, told), False)
            return
        holder = (*around, rng.choice(OTHER))
        if rng.random() < 0.5:
            inner = rng.choice([("ul", "li", "a"), ("a",), ("ul", "li"), ("p", "a")])
            for _ in range(rng.randint(1, 8)):
                add((*holder, *inner), words(1, 3), False, inner[-1] == "a")
        else:
            for _ in range(rng.randint(1, 3)):
                add((*holder, *rng.choice([(), (), ("p",), ("div",), ("h3",), ("p", "b")])), words(1, 60), False)

    for _ in range(rng.randint(0, 4)):
        other(outer)
    if rng.random() < 0.95:
        holder = (*outer, *(("main",) if rng.random() < 0.2 else ()), rng.choice(MAIN))
        for i in range(rng.choice([1, 2, 3, 5, 8, 13, 30])):
            if i and rng.random() < 0.1:
                other(holder)
            kinds = [("h1",)] if not i and rng.random() < 0.7 else [("p",)] * 8 + [("p", "b"), ("h2",), *[("ul", "li")] * 3, ("blockquote",), ("pre",), ("div",), (), ("table", "tr", "td")]
            # An article may speak of cookies or licences; where its element says what it is, that stays.
            told = rng.choice(SIDE_TEXTS) if holder[-1] not in ("div", "section") and rng.random() < 0.08 else ""
            text = words(0, rng.choice([0, 0, 20, 120]), told) if told else words(1, rng.choice([3, 20, 120]))
            if rng.random() < 0.02:  # one word over and over
                text = " ".join([text.split()[0]] * rng.randint(2, 60))
            add((*holder, *rng.choice(kinds)), text, True, rng.random() < 0.02)
        if rng.random() < 0.4:
            other(holder)
    for _ in range(rng.randint(0, 4)):
        other(outer)
    return blocks, labels


#: Names that say something about an element; all others, such as c7, are left out.
NAMES = {name for element in [*MAIN, *OTHER] for name in element.split()} | {
    "html", "body", "wrapper", "container", "ul", "ol", "li", "a", "p", "b", "h1", "h2", "h3", "blockquote", "pre", "table", "tr", "td", "span"
}


#: Words met in training; others say nothing and would only share their bins.
WORDS = {word for text in [*SIDE_TEXTS, *COMMON] for word in text.split()}


@cache
def _bin(token: str, size: int) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % size


_paths: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Bins of all words on the path; those of the innermost elements weigh most."""
    found = _paths.get(path)
    if found is None:
        found = np.zeros(PATH_SIZE, np.float32)
        for element in path:
            for word in element.split():
                if word in NAMES:
                    found[_bin(word, PATH_SIZE)] = 1
        if len(_paths) > 50_000:
            _paths.clear()
        _paths[path] = found
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    for i, block in enumerate(blocks):
        out[i, :PATH_SIZE] = _path_vector(block.path)
        # Each different word counts by its share of the block's words, a block of few words less.
        different = set(_WORD.findall(block.text.lower()))
        for word in different & WORDS:
            out[i, PATH_SIZE + _bin(word, WORD_SIZE)] += WORD_WEIGHT / max(5, len(different))
        out[i, -4] = math.log1p(len(block.text)) / 5
        out[i, -3] = min(1.0, block.linked / len(block.text))
        out[i, -2] = i / len(blocks)
        out[i, -1] = block.text[-1] in ".!?"
    return out


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / math.sqrt(shape[-2])).astype(np.float32)
        # First axis: reading forwards and backwards.  Gates: input, forget, output, candidate.
        self.weights = [
            scale(2, SIZE, 4 * HIDDEN), scale(2, HIDDEN, 4 * HIDDEN), np.zeros((2, 1, 4 * HIDDEN), np.float32),
            scale(2 * HIDDEN, 1), np.zeros(1, np.float32),
        ]

    @staticmethod
    def _both_ways(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each sequence of ``x`` (pages, blocks, values) as it is and reversed within its length."""
        step = np.arange(x.shape[1])
        back = np.where(step < lengths[:, None], lengths[:, None] - 1 - step, step)
        return np.stack([x, np.take_along_axis(x, back[:, :, None], axis=1)])

    def run(self, x: np.ndarray, lengths: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """Scores (pages, blocks) and, when ``learning``, what the backward pass needs."""
        wx, wh, bias, out, out_bias = self.weights
        both = self._both_ways(x, lengths)
        given = np.einsum("dpbi,dig->dpbg", both, wx, optimize=True) + bias[:, None]
        h = np.zeros((2, len(x), HIDDEN), np.float32)
        c = np.zeros_like(h)
        steps = []
        hidden = np.empty((2, len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(x.shape[1]):
            gates = given[:, :, t] + h @ wh
            sig = 1 / (1 + np.exp(-gates[..., : 3 * HIDDEN]))
            i, f, o = np.split(sig, 3, axis=-1)
            g = np.tanh(gates[..., 3 * HIDDEN :])
            before, h_before = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            hidden[:, :, t] = h
            if learning:
                steps.append((i, f, o, g, before, tc, h_before))
        state = np.concatenate([hidden[0], self._both_ways(hidden[1], lengths)[1]], axis=-1)
        return (state @ out)[..., 0] + out_bias, [both, steps, state]

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, by backpropagation through time."""
        _, wh, _, out, _ = self.weights
        scores, (both, steps, state) = self.run(x, lengths, learning=True)
        real = np.arange(x.shape[1]) < lengths[:, None]
        error = (np.where(real, 1 / (1 + np.exp(-scores)) - labels, 0) / real.sum()).astype(np.float32)[..., None]
        d_state = error @ out.T
        d_hidden = np.stack([d_state[..., :HIDDEN], self._both_ways(d_state[..., HIDDEN:], lengths)[1]])
        d_given = np.empty((2, len(x), x.shape[1], 4 * HIDDEN), np.float32)
        dh, dc, d_wh = np.zeros((2, len(x), HIDDEN), np.float32), 0, np.zeros_like(wh)
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, g, before, tc, h_before = steps[t]
            dh = dh + d_hidden[:, :, t]
            dc = dc + dh * o * (1 - tc * tc)
            d_gates = np.concatenate(
                [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=-1
            )
            d_given[:, :, t] = d_gates
            d_wh += np.swapaxes(h_before, 1, 2) @ d_gates
            dh, dc = d_gates @ np.swapaxes(wh, 1, 2), dc * f
        return [
            np.einsum("dpbi,dpbg->dig", both, d_given, optimize=True), d_wh, d_given.sum(axis=(1, 2))[:, None],
            np.einsum("pbh,pbo->ho", state, error), error.sum(axis=(0, 1)),
        ]

    def labels(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text.  Pages of similar length run together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        start = 0
        while start < len(order):
            stop = start + 1
            while stop < len(order) and (stop - start + 1) * len(pages[order[stop]]) <= 8192:
                stop += 1
            x, lengths = padded([features(pages[i]) for i in order[start:stop]])
            scores, _ = self.run(x, lengths)
            for i, row, length in zip(order[start:stop], scores, lengths):
                found[i] = row[:length] > 0
            start = stop
        return found


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of different length as one array, and their lengths."""
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), lengths.max(), *rows[0].shape[1:]), np.float32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out, lengths


@cache
def trained(pages: int = TRAINING_PAGES, passes: int = PASSES, seed: int = 1) -> Labeller:
    """A labeller fitted with Adam on ``pages`` composed pages; the same arguments give the same model."""
    rng = random.Random(seed)
    made = sorted((compose(rng) for _ in range(pages)), key=lambda page: len(page[0]))
    made = [page for page in made if page[0]]
    batches = []
    for start in range(0, len(made), 32):
        part = made[start : start + 32]
        x, lengths = padded([features(b) for b, _ in part])
        batches.append((x, lengths, padded([np.array(y, np.float32) for _, y in part])[0]))
    model = Labeller(seed)
    mean = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    step = 0
    for done in range(passes):
        rng.shuffle(batches)
        for x, lengths, labels in batches:
            step += 1
            rate = 0.01 * (1 - done / passes)
            for k, gradient in enumerate(model.gradients(x, lengths, labels)):
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.99 * square[k] + 0.01 * gradient**2
                model.weights[k] -= (
                    rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                ).astype(np.float32)
    return model


def main_texts(df: DataFrame, column: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the main text of the pages in ``column``, one line per block.

    Null and empty pages, and pages without main text, give empty text.  An
    existing column called ``out`` is replaced.
    """
    df = df.drop(out)
    weights = trained().weights

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Labeller()
        model.weights = weights
        for batch in rows:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                pages = [blocks_of(page or "") for page in part.column(column).to_pylist()]
                texts = [
                    "\n".join(block.text for block, main in zip(page, labels) if main)
                    for page, labels in zip(pages, model.labels(pages))
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, out]
                )

    return df.mapInArrow(batches, T.StructType([*df.schema, T.StructField(out, T.StringType())]))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = main_texts(read(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.selectExpr("page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars")
