"""The comparison of sources against a plain version that visits every term."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from geomart.llm import divergence


def plain(rows, most=200):
    rows = [tuple(x or "" for x in r) for r in rows]
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
    out = []
    for lang in {r[1] for r in rows}:
        kept = [t for t, n in found_in[lang].items() if n >= 3]
        sources = sorted({s for _, x, s in rows if x == lang})

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of = {s: rates(counts[lang, s]) for s in sources}
        usual = rates(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(of[s][t], usual[t]), t.encode(), t) for t in kept if counts[lang, s][t] and of[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


WORDS = "the of and Rain RAIN café CAFÉ 日本 naïve snow sun wind".split()
ROWS = [(" ".join(WORDS[(i * k) % 12] for k in range(i % 9)) + f" w{i % 7}x!", ("en", "de", None)[i % 3], ("a", "b", "c b", None)[i % 4]) for i in range(120)]
ROWS += [(None, "en", "z"), ("", "en", "y"), ("only once", "fr", "a"), (None, "fr", "b"), ("12 34", None, None), ("\x7fA\x00b" * 50, "de", "a"), (ROWS[5][0], "en", "a")]


def run(spark, rows):
    df = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, value int, term string")
    return sorted(tuple(r) for r in divergence.compare_sources(df).collect())


@pytest.mark.parametrize("slice_terms", [4_000_000, 9])
def test_matches_plain_version(spark, monkeypatch, slice_terms):
    monkeypatch.setattr(divergence, "SLICE_TERMS", slice_terms)
    assert run(spark, ROWS) == plain(ROWS)


def test_no_terms_and_no_rows(spark):
    rows = [("a b", "en", "x"), (None, "en", "y")]
    assert run(spark, rows) == plain(rows) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert run(spark, []) == []


def test_terms_never_pass_through_the_driver(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "text string, lang string, source string")

    def refuse(*args, **kwargs):
        raise AssertionError("rows pass through the driver")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", refuse)
        for name in ("collect", "toPandas", "toArrow", "toLocalIterator"):
            m.setattr(type(df), name, refuse)
        found = divergence.compare_sources(df)
    assert sorted(tuple(r) for r in found.collect()) == plain(ROWS)


def test_long_terms_are_handed_on_early(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_TERMS", 100_000)
    texts = [chr(0x4E00 + i) * 1_000_000 for i in range(8)]  # made up: each text is one term of 3 MB
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["zh"] * 8, "source": ["a"] * 8})
    parts = list(divergence._counted(iter([batch])))
    assert max(part.nbytes for part in parts) < 5_000_000
    assert sorted(t for part in parts for t in part["term"].to_pylist()) == texts
