"""Main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks: stretches of text between block-level
tags. Each block is described by its ancestors' tags, classes and ids and by
its text; neighbouring labels influence each other. The model is trained on
labelled pages, and the best labelling is decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.sources.tables import read_table

TRAINING_PAGES = 400  # at most so many of the given pages are used for training
FEATURES = 1 << 14

# Skipped whole: comments, and elements without text of the page. Only the text
# of scripts, styles and text areas runs to the end of a page without an end tag;
# of the others, the tag alone is skipped then, as if it is closed in itself.
# Elements of the same name may stand inside.
_INSIDE = r"[^<]*+(?:<(?!/?\2\b)[^<]*+)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|iframe|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>"
    rf"(?:(?<!/>){_INSIDE}(?:<\2\b(?:[^>]*/>|{_INSIDE}</\2\s*>){_INSIDE})*+</\2\s*>)?"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
# Any other start tag ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes".split())
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Za-z]+")
_BLANKS = re.compile(r"[\x20\x09-\x0D]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """``(ancestors, text, characters in links)`` of every block with text, in
    page order. An ancestor is its tag with the words of its class, id and role."""
    blocks, path, parts, linked = [], [], [], 0

    def flush() -> None:
        nonlocal linked
        text = _BLANKS.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            blocks.append((tuple(path), text, linked))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        raw, close, tag, more, text = m.group(1) or m.group(2), m.group(3), m.group(4), m.group(5), m.group(6)
        if text is not None:
            parts.append(text)
            if any(p.startswith("a ") for p in path):
                linked += len(text)
        elif tag:
            tag = tag.lower()
            if tag not in INLINE:
                flush()
            if close:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ", 1)[0] == tag), None)
                if at is not None:
                    del path[at:]
                continue
            if tag not in IN_HEAD and path and path[-1].startswith("head "):
                path.pop()
            if tag not in VOID and not more.endswith("/"):
                if tag in ENDS_P:
                    at = next((i for i, p in enumerate(path) if p.startswith("p ")), None)
                    if at is not None:
                        del path[at:]
                hints = " ".join(w.lower() for h in _HINT.finditer(more) for w in _WORD.findall("".join(filter(None, h.groups())))) if "=" in more else ""
                path.append(f"{tag} {hints}")
        elif raw:
            flush() if raw.lower() not in ("script", "style") else None
    flush()
    return blocks


def _path_features(path: tuple[str, ...]) -> tuple[int, ...]:
    names = {"t:" + p.split(" ", 1)[0] for p in path} | {"c:" + w for p in path for w in p.split(" ")[1:] if w}
    names.add("own:" + (path[-1].split(" ", 1)[0] if path else ""))
    return tuple(crc32(n.encode()) % FEATURES for n in names)


def _text_features(text: str, linked: int) -> tuple[int, ...]:
    size = len(text)
    names = (f"len:{min(size.bit_length(), 10)}", f"link:{min(4, 4 * linked // size)}", f"stop:{text[-1] in '.!?:;'}",
             f"comma:{',' in text}", f"mark:{text[0] in '©|' or '@' in text}")
    return tuple(crc32(n.encode()) % FEATURES for n in names)


# Parts of made-up labelled pages: where a block stands, its text's length in
# words, how many there are, and whether it belongs to the main text.
_BEFORE = """
header|div class=logo|2|1|0
header|h1 class=site-title|3|1|0
div class=header|p class=tagline|6|1|0
nav|ul|1|6|0
div class=menu|ul|2|5|0
div id=navigation|a|1|6|0
div class=breadcrumb|span|2|3|0
div class=cookie-notice|p|18|1|0
div class=banner notice|p|12|1|0
div class=ad|p|9|1|0
div class=advertisement|div|12|1|0
form class=search|label|2|1|0
""".split("\n")[1:-1]
_MAIN = """
article|p|40|4|1
article|p|6|3|1
main|p|35|4|1
main|section|30|3|1
div class=content|p|45|4|1
div class=post-body|p|30|5|1
div id=article|p|25|4|1
div class=entry-content|blockquote|25|2|1
div class=story|p|50|3|1
article|li|8|4|1
div class=text|div|40|3|1
td|p|40|3|1
""".split("\n")[1:-1]
_AFTER = """
aside|p|12|3|0
div class=sidebar|ul|4|5|0
div class=related|a|7|4|0
div class=share social|a|1|4|0
div class=comments|p|30|4|0
section id=comments|div class=comment|22|4|0
div class=reply response|p|18|2|0
form|label|3|3|0
form class=newsletter subscribe|p|14|1|0
div class=promo sponsored|p|14|1|0
footer|p|10|2|0
div class=footer|p|8|2|0
div class=copyright|span|6|1|0
""".split("\n")[1:-1]


def made_up_pages(seed: int = 1) -> list[tuple[list, list[int]]]:
    """Labelled pages of common layouts, as blocks and labels."""
    rng, pages = np.random.default_rng(seed), []
    for i in range(240):
        chosen = [*rng.choice(_BEFORE, 4, False), _MAIN[i % len(_MAIN)], *rng.choice(_AFTER, 4, False)]
        markup, labels = "", []
        for line in chosen:
            outer, inner, words, count, label = line.split("|")
            if label == "1" and i % 4:
                markup += f"<{outer}><h1>{'Word ' * 5}</h1></{outer.split()[0]}>"
                labels.append(1)
            for _ in range(int(rng.integers(1, int(count) + 1))):
                text = " ".join(["word"] * max(1, int(int(words) * rng.uniform(0.3, 1.8))))
                text = f"<a href=x>{text}</a>" if inner in ("ul", "a") else text + "." * (int(words) > 7)
                tag = "div" if inner == "a" or inner.startswith("span") or inner == "label" else inner
                attribute = " class=".join([""] + [inner.split("=", 1)[1]]) if "=" in inner else ""
                markup += f"<{_quoted(outer)}><{tag.split()[0]}{_quoted(attribute)}>{text}</{tag.split()[0]}></{outer.split()[0]}>"
                labels.append(int(label))
        pages.append((leaf_blocks(markup), labels))
    return pages


def _quoted(tag: str) -> str:
    return re.sub(r"=(.*)$", r'="\1"', tag)


def marked_labels(blocks) -> list[int] | None:
    """Labels that a page's own semantic tags give; None if it has no article or main tag."""
    tags = [{p.split(" ", 1)[0] for p in path} for path, _, _ in blocks]
    if not any(t & {"article", "main"} for t in tags):
        return None
    return [int(bool(t & {"article", "main"}) and not t & {"nav", "header", "footer", "aside", "form"}) for t in tags]


def train(pages: list[tuple[list, list[int]]], rounds: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights for the label "main text" and the label transitions, by
    gradient ascent on the penalised conditional likelihood of all pages."""
    pages = [(b[:200], y[:200]) for b, y in pages if b]
    n, longest = len(pages), max(len(b) for b, _ in pages)
    page, place, feature, target = [], [], [], np.zeros((n, longest))
    size = np.array([len(b) for b, _ in pages])
    for i, (blocks, labels) in enumerate(pages):
        target[i, :len(labels)] = labels
        for j, (path, text, linked) in enumerate(blocks):
            for f in _path_features(path) + _text_features(text, linked):
                page.append(i), place.append(j), feature.append(f)
    at, feature = np.array(page) * longest + np.array(place), np.array(feature)
    inside = np.arange(longest)[None, :] < size[:, None]
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    seen_w, seen_m = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    pair = inside[:, 1:]
    y = target.astype(int)
    counted = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        unary = np.zeros((n, longest, 2))
        unary[:, :, 1] = np.bincount(at, weights[feature], n * longest).reshape(n, longest)
        forward, backward = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(moves[None] + (unary[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(inside[:, t + 1, None], on, 0)
        total = np.logaddexp.reduce(forward[np.arange(n), size - 1], 1)
        chance = np.where(inside, np.exp(np.minimum(forward + backward - total[:, None, None], 0))[:, :, 1], 0)
        both = np.exp(forward[:, :-1, :, None] + moves + (unary + backward)[:, 1:, None, :] - total[:, None, None, None])
        expected = np.where(pair[:, :, None, None], both, 0).sum((0, 1))
        slope = np.bincount(feature, (target - chance).ravel()[at], FEATURES) / n - decay * weights
        slope_m = (counted - expected) / n - decay * moves
        seen_w += slope ** 2
        seen_m += slope_m ** 2
        weights += 0.3 * slope / np.sqrt(seen_w)
        moves += 0.3 * slope_m / np.sqrt(seen_m)
    return weights, moves


def main_blocks(scores: list[float], moves: np.ndarray) -> list[int]:
    """The most probable labels for the blocks' scores (Viterbi)."""
    (a, b), (c, d) = moves.tolist()
    off, on, back = 0.0, 0.0, []
    for i, s in enumerate(scores):
        if i:
            from_off, from_on = (off + a >= on + c), (off + b >= on + d)
            off, on = (off + a if from_off else on + c), (off + b if from_on else on + d) + s
            back.append((0 if from_off else 1, 0 if from_on else 1))
        else:
            on = s
    labels = [int(on > off)] if scores else []
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def _extract(frames: Iterator[pd.DataFrame], weights: np.ndarray, moves: np.ndarray) -> Iterator[pd.DataFrame]:
    known: dict[tuple[str, ...], float] = {}
    for frame in frames:
        texts = []
        for page in frame["html"]:
            blocks, scores = leaf_blocks(page or ""), []
            for path, text, linked in blocks:
                if path not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[path] = float(weights[list(_path_features(path))].sum())
                scores.append(known[path] + float(sum(weights[f] for f in _text_features(text, linked))))
            texts.append(" ".join(b[1] for b, y in zip(blocks, main_blocks(scores, moves)) if y))
        yield frame.drop(columns="html").assign(text=texts)


def learn(pages: DataFrame, html_col: str = "html", at_most: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Trains on made-up layouts and on up to ``at_most`` given pages whose own
    tags mark the article; these are chosen by hash, so reruns agree."""
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)\\b")).select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("h"))
    labelled = made_up_pages()
    for row in marked.orderBy("h").limit(at_most).collect():
        blocks = leaf_blocks(row["html"])
        labels = marked_labels(blocks)
        if labels:
            labelled.append((blocks, labels))
    return train(labelled)


def extract_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray], html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and the main ``text`` of every page: its main blocks in
    page order, joined by a space; empty for null or empty pages."""
    rows = pages.select(*keep, F.col(html_col).alias("html"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "html")
    return rows.mapInPandas(partial(_extract, weights=model[0], moves=model[1]), kept + "text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    out = extract_text(pages, learn(pages), keep=("page_id", "url"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
