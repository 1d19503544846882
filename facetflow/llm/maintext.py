"""The main text of web pages, by a recurrent labeller that sees a page's blocks in order.

A bidirectional LSTM, in numpy, reads for each block the tags above it, its
hashed words and its shape, and decides for every block with all others in
view. It is trained here, on a bounded sample of pages: what a page itself marks
as article or as navigation, footer or advert serves as the label. Each sampled
page is also shown with other containers, since sites name theirs differently.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.bytetext import WORDLIKE, Texts, add_columns
from facetflow.llm.pageblocks import Block, blocks

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 160, 32, 12
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 4

#: Container names that mark main text, and those that mark everything else.
MAIN = [["article"], ["main"], ["div", "content"], ["div", "post"], ["div", "entry"], ["section", "story"], ["div", "main"], ["article", "post"], ["div", "article", "body"]]
OTHER = [
    ["nav"], ["header"], ["footer"], ["aside"], ["form"], ["menu"], ["dialog"], ["button"], ["select"], ["div", "nav"], ["div", "menu"], ["ul", "menu"],
    ["div", "header"], ["div", "footer"], ["div", "sidebar"], ["div", "side"], ["div", "widget"], ["div", "ad"], ["div", "ads"], ["div", "advert"], ["div", "banner"],
    ["div", "promo"], ["div", "sponsored"], ["div", "cookie"], ["div", "consent"], ["div", "notice"], ["div", "popup"], ["div", "newsletter"], ["div", "subscribe"],
    ["div", "comments"], ["section", "comments"], ["div", "comment"], ["ol", "comments"], ["div", "related"], ["div", "share"], ["div", "social"], ["div", "breadcrumb"],
    ["div", "login"], ["div", "search"], ["div", "copyright"],
]
MARKS = {x[-1]: label for label, kinds in ((1, MAIN), (0, OTHER)) for x in kinds}


def own_label(path: tuple[str, ...]) -> int | None:
    """What the page says of a block: 1 main text, 0 other, None if no container tells."""
    found = [MARKS[x] for x in path if x in MARKS]
    return min(found) if found else None


def features(pages: list[list[Block]]) -> np.ndarray:
    """One row for each block of all pages."""
    flat = [b for page in pages for b in page]
    out = np.zeros((len(flat), INPUT_SIZE), np.float32)
    if not flat:
        return out
    places: dict[str, int] = {}
    for i, b in enumerate(flat):
        for x in b.path:
            if (at := places.get(x)) is None:
                at = places[x] = crc32(x.encode()) % PATH_SIZE
            out[i, at] = 1
    texts = Texts.of(pa.array([b.text for b in flat])).lower()
    starts, ends, bounds = texts.words(WORDLIKE)
    counts = np.diff(bounds)
    cells = np.repeat(np.arange(len(flat)), counts) * WORD_SIZE + (texts.hashes(starts, ends) % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(cells, minlength=len(flat) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-4] = words / np.maximum(counts, 1)[:, None]
    sizes = np.diff(texts.offsets)
    out[:, -4] = np.log1p(sizes) / 8
    out[:, -3] = [b.linked for b in flat]
    out[:, -2] = [b.text[-1] in ".!?…\"”»" for b in flat]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """LSTM weights for both directions and the output layer."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = (INPUT_SIZE + HIDDEN_SIZE, 4 * HIDDEN_SIZE)
        self.weights = [(draw.standard_normal(shape) * 0.15).astype(np.float32) for _ in range(2)]
        self.weights.append((draw.standard_normal(2 * HIDDEN_SIZE + 1) * 0.15).astype(np.float32))

    def _read(self, x: np.ndarray, order: np.ndarray, active: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of all blocks. Step t takes the rows order[t, :active[t]] of x."""
        h, c = (np.zeros((order.shape[1], HIDDEN_SIZE), np.float32) for _ in range(2))
        out, kept = np.zeros((len(x), HIDDEN_SIZE), np.float32), []
        projected = x @ weights[:INPUT_SIZE]
        for rows, n in zip(order, active.tolist(), strict=True):
            rows = rows[:n]
            z = projected[rows] + h[:n] @ weights[INPUT_SIZE:]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN_SIZE]), np.tanh(z[:, 3 * HIDDEN_SIZE :])
            i, f, o = np.split(gates, 3, axis=1)
            before, old = c[:n].copy(), h[:n].copy()
            c[:n] = f * before + i * new
            tanh = np.tanh(c[:n])
            h[:n] = o * tanh
            out[rows] = h[:n]
            kept.append((rows, i, f, o, new, before, old, tanh))
        return out, kept

    @staticmethod
    def _orders(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows read at each step, forwards and backwards, longest page first, and how many pages reach it."""
        starts = np.cumsum(lengths) - lengths
        longest = np.argsort(-lengths, kind="stable")
        step = np.arange(lengths.max())[:, None]
        active = (step < lengths[longest]).sum(axis=1)
        return starts[longest] + step, starts[longest] + lengths[longest] - 1 - step, active

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability that each block is main text; `lengths` are the blocks of each page, none 0."""
        *orders, active = self._orders(lengths)
        both = [self._read(x, order, active, w)[0] for order, w in zip(orders, self.weights, strict=False)]
        return _sigmoid(np.concatenate(both, axis=1) @ self.weights[2][:-1] + self.weights[2][-1])

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through all blocks."""
        *orders, active = self._orders(lengths)
        runs = [self._read(x, order, active, w) for order, w in zip(orders, self.weights, strict=False)]
        states = np.concatenate([out for out, _ in runs] + [np.ones((len(x), 1), np.float32)], axis=1)
        error = (_sigmoid(states @ self.weights[2]) - labels) / len(x)
        result = []
        for k, (_, kept) in enumerate(runs):
            w, above = self.weights[k], np.outer(error, self.weights[2][k * HIDDEN_SIZE : (k + 1) * HIDDEN_SIZE])
            inputs, recurrent = np.zeros((len(x), 4 * HIDDEN_SIZE), np.float32), np.zeros_like(w[INPUT_SIZE:])
            dh, dc = (np.zeros((len(lengths), HIDDEN_SIZE), np.float32) for _ in range(2))
            for rows, i, f, o, new, before, old, tanh in reversed(kept):
                n = len(rows)
                h = dh[:n] + above[rows]
                c = dc[:n] + h * o * (1 - tanh**2)
                z = np.concatenate([c * new * i * (1 - i), c * before * f * (1 - f), h * tanh * o * (1 - o), c * i * (1 - new**2)], axis=1)
                inputs[rows] = z
                recurrent += old.T @ z
                dh[:n], dc[:n] = z @ w[INPUT_SIZE:].T, c * f
            result.append(np.concatenate([x.T @ inputs, recurrent]))
        return [*result, states.T @ error]

    @classmethod
    def train(cls, pages: list[list[Block]], steps: int = 260, batch: int = 32, seed: int = 7) -> Labeller | None:
        """Fit on pages whose containers tell main text from the rest, and on those that mark no main text.

        None if all pages are empty.
        """
        draw, model = random.Random(seed), cls(seed)
        pages = [page for page in map(labelled, pages) if page]
        if not pages:
            return None
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
        for step in range(1, steps + 1):
            shown = [varied(draw.choice(pages), draw) for _ in range(batch)]
            labels = np.array([label for page in shown for _, label in page], np.float32)
            lengths = np.array([len(page) for page in shown])
            slopes = model.gradients(features([[b for b, _ in page] for page in shown]), lengths, labels)
            for w, g, (m, v) in zip(model.weights, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return model


def labelled(page: list[Block]) -> list[tuple[Block, int]]:
    """The blocks of a page that can be learnt from, with 1 for main text and 0 for the rest.

    Where containers don't tell both apart, everything counts as main text that
    neither stands in an unwanted container nor consists of links.
    """
    labels = [own_label(b.path) for b in page]
    if {0, 1} <= set(labels):
        return [(b, label) for b, label in zip(page, labels, strict=True) if label is not None]
    return [(b, int(label != 0 and b.linked < 0.5)) for b, label in zip(page, labels, strict=True)]


def varied(page: list[tuple[Block, int]], draw: random.Random) -> list[tuple[Block, int]]:
    """The blocks of a page with their labels, at times with other containers and further unwanted blocks."""
    rename: dict[str, list[str]] = {}
    main = draw.choice(MAIN)
    changed, out = draw.random() < 0.6, []
    for b, label in page:
        if changed:
            path: list[str] = []
            for x in b.path:
                path += [x] if x not in MARKS else main if MARKS[x] else rename.setdefault(x, draw.choice(OTHER))
            b = b._replace(path=tuple(path))
        out.append((b, label))
    for _ in range(draw.choice([0, 0, 1, 2, 3]) if changed else 0):
        source, label = draw.choice(out)
        inside = next((b.path[: k + 1] for b, own in out if own for k, x in enumerate(b.path) if x in main), ()) if draw.random() < 0.4 else source.path[:2]
        extra = Block((*inside, *draw.choice(OTHER), draw.choice(["p", "div", "li", "span"])), source.text, draw.choice([0.0, 0.0, 1.0]))
        at = draw.randrange(len(out) + 1)
        out[at:at] = [(extra, 0)] * draw.choice([1, 1, 2, 4])
    return out


def extract(pages: DataFrame, model: Labeller | None, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """`pages` with `text`, the blocks of main text joined by line breaks, and `n_chars`, its length.

    A null or empty page and one without text give an empty text, as does any page without a model.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        model, found = shared.value, [blocks(x) if x else [] for x in batch.column(html).to_pylist()]
        texts = [""] * len(found)
        if model and (filled := [i for i, page in enumerate(found) if page]):
            lengths = np.array([len(found[i]) for i in filled])
            main = iter((model.scores(features([found[i] for i in filled]), lengths) > 0.5).tolist())
            for i in filled:
                texts[i] = "\n".join([b.text for b in found[i] if next(main)])
        return [pa.array(texts), pa.array(list(map(len, texts)), pa.int64())]

    return add_columns(pages, html, "text string, n_chars long", run, keep)


def sample_pages(pages: DataFrame, html: str, key: str, n: int) -> Iterator[str]:
    """About `n` pages chosen by the hash of `key`, whatever the size of the table."""
    total = pages.count()
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    rows = pages.filter(F.col(html).isNotNull() & (draw < n / max(total, 1))).select(html, key).orderBy(F.xxhash64(key), html)
    return (r[0] for r in rows.toLocalIterator())


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a labeller trained on about 300 of them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = Labeller.train([blocks(x) for x in sample_pages(pages, "html", "page_id", 300)])
    return extract(pages, model, keep=["page_id", "url"])
