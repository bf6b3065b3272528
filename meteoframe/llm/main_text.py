"""Extract the main text of web pages with a recurrent block labeller."""

from __future__ import annotations

import random
from dataclasses import dataclass
from html import escape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts
from meteoframe.llm.html_blocks import Block, page_blocks

# Pages whose texts the labeller is trained on.
TRAINING_PAGES = 300
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 192, 32, 16
# Characters of a text block that practice pages use at most; pages to be labelled are always read whole.
PRACTICE_CHARS = 1500
# Blocks, padding included, that are labelled side by side; a page with more of them runs alone.
SIDE_BY_SIDE = 20_000
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 4

# Containers as web pages use them: what holds an article, and what stands around or inside one.
MAIN = ["article", "main", "div class=content", "div id=main-content", "div class=post-body", "div class=article-body", "div class=entry-content", "section class=story", "div role=main"]
AROUND = ["nav", "header", "footer", "aside", "div class=menu", "div class=navbar", "div class=sidebar", "div id=footer", "div id=header", "div class=cookie-notice", "div class=cookie-banner", "div class=notice", "div class=ad", "div class=advert", "div class=ads sponsored", "div class=breadcrumb", "div class=related", "div class=newsletter signup", "form", "div class=popup modal", "div class=share social"]
INSIDE = ["aside", "div class=ad", "div class=advert", "section class=comments", "div id=comments", "div class=comment-list", "ol class=comments", "form", "div class=related", "div class=share social", "div class=promo"]


def _vectors(blocks: list[Block]) -> np.ndarray:
    """Hashed tag path, hashed words, length, share of links and place of each block."""
    out = np.zeros((len(blocks), INPUT_SIZE), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    rows, places, shares, rest = [], [], [], []
    for row, block in enumerate(blocks):
        path = paths.get(block.path)
        if path is None:
            pairs = [a + ">" + b for a, b in zip(block.path, block.path[1:])]
            path = paths[block.path] = np.zeros(PATH_SIZE, np.float32)
            path[[crc32(n.encode("utf-8", "replace")) % PATH_SIZE for n in [*block.path, *pairs]]] = 1
        out[row, :PATH_SIZE] = path
        words = block.text.split(" ")
        places += [PATH_SIZE + crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words]
        rows += [row] * len(words)
        shares += [1 / len(words)] * len(words)
        rest.append((min(len(block.text), 1000), block.linked / len(block.text), row == 0, row == len(blocks) - 1))
    if blocks:
        np.add.at(out, (rows, places), shares)
        out[:, -4:] = rest
        out[:, -4] = np.log1p(out[:, -4]) / 7
    return out


@dataclass
class BlockLabeller:
    """A bidirectional LSTM that gives every block of a page its chance to be main text."""

    weights: dict[str, np.ndarray]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of each block; pages of similar length run together, as long as they are short."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        start = 0
        while start < len(order):
            chosen = order[start : start + min(64, max(1, SIDE_BY_SIDE // len(pages[order[start]])))]
            start += len(chosen)
            chances, _ = self._forward([pages[i] for i in chosen], learning=False)
            for column, i in enumerate(chosen):
                out[i] = chances[: len(pages[i]), column]
        return out

    def _forward(self, pages: list[np.ndarray], learning: bool = True) -> tuple[np.ndarray, tuple]:
        sizes = np.array([len(p) for p in pages])
        inputs = np.zeros((sizes.max(), len(pages), INPUT_SIZE), np.float32)
        for column, page in enumerate(pages):
            inputs[: len(page), column] = page
        back = _reversed_places(sizes)
        ahead, ahead_steps = _run_lstm(inputs, self.weights["ahead"], self.weights["ahead_state"], learning)
        behind, behind_steps = _run_lstm(_pick(inputs, back), self.weights["behind"], self.weights["behind_state"], learning)
        states = np.concatenate((ahead, _pick(behind, back)), axis=2)
        chances = _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])
        return chances, (sizes, inputs, back, states, ahead_steps, behind_steps)

    def train_step(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss over all blocks."""
        chances, (sizes, inputs, back, states, ahead, behind) = self._forward(pages)
        wanted = np.zeros_like(chances)
        for column, label in enumerate(labels):
            wanted[: len(label), column] = label
        error = (chances - wanted) * (np.arange(len(chances))[:, None] < sizes) / sizes.sum()
        to_states = error[:, :, None] * self.weights["out"][:-1]
        out = np.append(np.tensordot(error, states, ((0, 1), (0, 1))), error.sum())
        first = _unroll(to_states[:, :, :HIDDEN_SIZE], inputs, self.weights["ahead_state"], ahead)
        second = _unroll(_pick(to_states[:, :, HIDDEN_SIZE:], back), _pick(inputs, back), self.weights["behind_state"], behind)
        return dict(zip(("ahead", "ahead_state", "behind", "behind_state", "out"), (*first, *second, out)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reversed_places(sizes: np.ndarray) -> np.ndarray:
    """For each step and page the place read from the page's end; padding stays where it is."""
    step = np.arange(sizes.max())[:, None]
    return np.where(step < sizes, sizes - 1 - step, step)


def _pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return values[places, np.arange(places.shape[1])]


def _run_lstm(inputs: np.ndarray, weights: np.ndarray, state_weights: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """All outputs, and when learning what each step needs for its gradient."""
    size = HIDDEN_SIZE
    fed = inputs @ weights[:-1] + weights[-1]
    output = cell = np.zeros((inputs.shape[1], size), np.float32)
    outputs, steps = np.zeros((*inputs.shape[:2], size), np.float32), []
    for step, value in enumerate(fed):
        gates = value + output @ state_weights
        opened, new = _sigmoid(gates[:, : 3 * size]), np.tanh(gates[:, 3 * size :])
        put, keep, show = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
        before, last = cell, output
        cell = keep * cell + put * new
        shown = np.tanh(cell)
        output = outputs[step] = show * shown
        if learning:
            steps.append((put, keep, show, new, before, shown, last))
    return outputs, steps


def _unroll(errors: np.ndarray, inputs: np.ndarray, state_weights: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and state weights, going back through the steps."""
    gates = np.zeros((*errors.shape[:2], 4 * HIDDEN_SIZE), np.float32)
    state = np.zeros_like(state_weights)
    from_next = cell = np.zeros(errors.shape[1:], np.float32)
    for step in range(len(steps) - 1, -1, -1):
        put, keep, show, new, before, shown, last = steps[step]
        output = errors[step] + from_next
        cell = cell + output * show * (1 - shown**2)
        parts = (cell * new * put * (1 - put), cell * before * keep * (1 - keep), output * shown * show * (1 - show), cell * put * (1 - new**2))
        gates[step] = np.concatenate(parts, axis=1)
        state += last.T @ gates[step]
        from_next, cell = gates[step] @ state_weights.T, cell * keep
    into = np.tensordot(inputs, gates, ((0, 1), (0, 1)))
    return np.concatenate((into, gates.sum(axis=(0, 1))[None])), state


def practice_page(texts: list[str], draw: random.Random) -> tuple[list[Block], np.ndarray]:
    """A page with known main text, built from real text blocks in a drawn layout."""
    main: set[str] = set()

    def element(opening: str, inner: str) -> str:
        name, _, attribute = opening.partition(" ")
        key, _, value = attribute.partition("=")
        return f'<{name} {key}="{value}">{inner}</{name}>' if attribute else f"<{name}>{inner}</{name}>"

    def side(kinds: list[str]) -> str:
        kind = draw.choice(kinds)
        words = [" ".join(draw.choice(texts).split()[: draw.randint(1, 25)]) for _ in range(draw.randint(1, 6))]
        if kind in ("nav", "div class=menu", "div class=navbar") or draw.random() < 0.3:
            return element(kind, "<ul>" + "".join(f'<li><a href="/">{escape(w[:30])}</a></li>' for w in words) + "</ul>")
        if draw.random() < 0.4:
            return element(kind, escape(words[0]))
        return element(kind, "".join(f"<p>{escape(w)}</p>" for w in words))

    body = []
    for place in range(draw.choice((1, 2, 3, 5, 8, 12, 20, 40))):
        text = draw.choice(texts)
        if draw.random() < 0.3:
            text = " ".join(text.split()[: draw.randint(1, 4)])
        if draw.random() < 0.15:
            text = " ".join(text.split()[:3] * draw.choice((3, 20, 100)))
        text = f"{text} {place}"  # tells it apart from the same words elsewhere
        main.add(text)
        kind = draw.choice(("h1", "h2", "p")) if place == 0 else draw.choice(("p",) * 8 + ("h2", "li", "blockquote", "pre", "div"))
        body.append(element(kind, escape(text)))
        if draw.random() < 0.06:
            body.append(side(INSIDE))
    if draw.random() < 0.25:
        body.append(side(INSIDE))
    middle = element(draw.choice(MAIN), "".join(body))
    if draw.random() < 0.12:  # older pages stand in a table, with the menu in the first column
        middle = f"<table><tr><td>{side(AROUND)}</td><td>{''.join(body)}</td></tr></table>"
    for _ in range(draw.choice((0, 0, 1, 2))):
        middle = f"<div>{middle}</div>"
    before = "".join(side(AROUND) for _ in range(draw.randint(0, 4)))
    after = "".join(side(AROUND + INSIDE) for _ in range(draw.randint(0, 3)))
    blocks = page_blocks(f"<html><body>{before}{middle}{after}</body></html>")
    return blocks, np.array([b.text in main for b in blocks], np.float32)


def fit_labeller(pages: list[str], rounds: int = 500, batch: int = 18, seed: int = 7) -> BlockLabeller:
    """Train on pages built from the given pages' text blocks, with Adam; the same pages give the same weights."""
    texts = sorted({b.text[:PRACTICE_CHARS] for html in pages for b in page_blocks(html)}) or ["text"]
    draw, noise = random.Random(seed), np.random.default_rng(seed)
    size = HIDDEN_SIZE
    shapes = {"ahead": (INPUT_SIZE + 1, 4 * size), "ahead_state": (size, 4 * size), "behind": (INPUT_SIZE + 1, 4 * size), "behind_state": (size, 4 * size), "out": (2 * size + 1,)}
    weights = {k: (noise.standard_normal(s) * 0.15).astype(np.float32) for k, s in shapes.items()}
    model = BlockLabeller(weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        drawn = [(b, y) for b, y in (practice_page(texts, draw) for _ in range(batch)) if b]
        found = model.train_step([_vectors(b) for b, _ in drawn], [y for _, y in drawn])
        for key, change in found.items():
            mean[key] = 0.9 * mean[key] + 0.1 * change
            square[key] = 0.99 * square[key] + 0.01 * change**2
            rate = 0.02 * (1 - 0.9 * step / rounds)
            weights[key] -= (rate * mean[key] / (1 - 0.9**step) / (np.sqrt(square[key] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def learn_labeller(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """Train on the text of a bounded sample of the pages."""
    order = F.xxhash64("page_id")
    rows = pages.where(F.col("html").isNotNull()).select("html", order.alias("place")).orderBy("place").limit(training_pages)
    return fit_labeller(rows.toArrow()["html"].to_pylist())


def main_texts(labeller: BlockLabeller, pages: list[str]) -> list[str]:
    """The blocks labelled as main text, joined by line breaks, for each page."""
    blocks = [page_blocks(html) for html in pages]
    chances = labeller.label([_vectors(b) for b in blocks])
    return ["\n".join(b.text for b, c in zip(own, chance) if c >= 0.5) for own, chance in zip(blocks, chances)]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out. A null or
    empty page, or one without main text, gives an empty string. Repeated rows are read one by one.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = main_texts(sent.value, batch.column("html").fill_null("").to_pylist())
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_texts(pages.select("page_id", "url", "html"), work, f"page_id {kind}, url string, text string", "html")
