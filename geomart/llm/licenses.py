"""Find licence statements with ordered signature rules.

A text is reduced to its words; each rule is a regular expression over them
with a keyword that must occur first. Rules are ordered: of two detections of
which one lies inside the other, the outer stays; of two over the same words,
the one whose rule comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import BLOCK, lower_ascii, regex_spans, split_words
from geomart.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, each word for word, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, the licence's name as words, and a word that every form contains.
NAMES = """
mit|mit|mit
mit-0|mit 0|mit
apache|apache(?: software)?|apache
gpl|gnu general public|general
gpl|gpl|gpl
lgpl|gnu (?:lesser|library) general public|general
lgpl|lgpl|lgpl
agpl|gnu affero general public|affero
agpl|agpl|agpl
fdl|gnu free documentation|documentation
mpl|mozilla public|mozilla
mpl|mpl|mpl
epl|eclipse public|eclipse
epl|epl|epl
cpl|common public|common public
cddl|common development and distribution|common development
bsd|(?:new |modified |simplified )?bsd|bsd
bsd|berkeley software distribution|berkeley
0bsd|zero clause bsd|zero clause
isc|isc|isc
zlib|zlib(?: libpng)?|zlib
boost|boost software|boost
artistic|artistic|artistic
unlicense|unlicense|unlicense
wtfpl|do what the fuck you want to public|you want to public
wtfpl|wtfpl|wtfpl
cc0|cc0|cc0
cc0|creative commons zero|creative commons
cc-by-nc-sa|creative commons attribution non ?commercial share ?alike|creative commons
cc-by-nc-nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s|creative commons
cc-by-nc|creative commons attribution non ?commercial|creative commons
cc-by-sa|creative commons attribution share ?alike|creative commons
cc-by-nd|creative commons attribution no ?deriv(?:ative)?s|creative commons
cc-by|creative commons attribution|creative commons
cc-by-sa|cc by sa|cc by
cc-by-nc|cc by nc|cc by
cc-by|cc by|cc by
ofl|sil open font|open font
osl|open software|open software
afl|academic free|academic
eupl|european union public|european union
cecill|cecill|cecill
ncsa|university of illinois ncsa open source|ncsa
python|python software foundation|python
php|php|php
ruby|ruby|ruby
vim|vim|vim
w3c|w3c(?: software)?|w3c
openssl|openssl|openssl
postgresql|postgresql|postgresql
odbl|open database|open database
bsl|business source|business source
sspl|server side public|server side
ms-pl|microsoft public|microsoft
upl|universal permissive|universal permissive
""".split("\n")[1:-1]

# Ways to name a licence, surest first: how sure each is, and its form.
FORMS = (
    (1.0, r"spdx license identifier {name}(?: [0-9]+)*(?: only| or later)?"),
    (0.95, r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?(?: version| v)?(?: ?[0-9]+)*"),
    (0.9, r"{name} licen[sc]e (?:version |v ?)?[0-9]+(?: [0-9]+)*"),
    (0.8, r"{name} licen[sc]e"),
)

# Passages from licence texts themselves: label, keyword, words.
PASSAGES = (
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "as is without", r"this software is provided as is without any express or implied warranty"),
    ("gpl", "free software foundation", r"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released into|dedicated to|placed in|in) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order: ``(label, keyword, pattern, sureness)``."""
    rules = [(label, phrase, phrase, 0.8) for phrase, label in PHRASES.items()]
    rules += [(label, keyword, words, 0.9) for label, keyword, words in PASSAGES]
    for sure, form in FORMS:
        for label, name, keyword in (line.split("|", 1)[:1] + line.split("|", 1)[1].rsplit("|", 1) for line in NAMES):
            rules.append((label, keyword, form.format(name=f"(?:{name})"), sure))
    return rules


def _whole_words(pattern: str) -> str:
    return rf"(?<![^ ])(?:{pattern})(?![^ ])"


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``phrase_starts`` (word positions of the fixed phrases)
    and ``licenses``: the detections left, as ``(start, last, rank, label,
    sure)`` in words. Null and empty texts have no words and no detections."""
    words = split_words(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS)
    docs = docs.withColumn("_words", words)
    docs = docs.withColumn("n_words", F.size("_words").cast("long"))
    # Every rule's words include one of these; other texts are not read again.
    gate = r"licen[sc]e|permission|redistribut|warranty|unencumbered|public domain|all rights reserved| under "
    joined = F.array_join("_words", " ")
    docs = docs.withColumn("_line", F.when(F.arrays_overlap("_words", F.array(*[F.lit(w) for w in (
        "license", "licence", "licensed", "released", "distributed", "available", "published", "permission",
        "redistribution", "redistribute", "warranty", "unencumbered", "domain", "rights")])), joined)).drop("_words")
    docs = docs.withColumn("_line", F.when(F.col("_line").rlike(gate), F.col("_line")))
    rules = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(_whole_words(pattern)).alias("pattern"), F.lit(sure).alias("sure"))
                      for i, (label, keyword, pattern, sure) in enumerate(signature_rules())])
    line = F.col("_line")

    # Words are one blank apart, so the blanks before a place number its word.
    blanks = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" ")))

    def detect(rule: Column) -> Column:
        return F.transform(regex_spans(line, rule["pattern"], measure=blanks), lambda s: F.struct(
            s["start"].alias("start"), (-s["stop"]).alias("last"), rule["rank"].alias("rank"),
            rule["label"].alias("label"), rule["sure"].alias("sure")))

    none = F.array().cast("array<struct<start:int,last:int,rank:int,label:string,sure:double>>")
    gated = F.filter(rules, lambda r: F.contains(line, r["keyword"]))
    docs = docs.withColumn("_all", F.when(line.isNotNull(), F.array_sort(F.flatten(F.transform(gated, detect)))).otherwise(none))
    docs = docs.withColumn("phrase_starts", F.transform(F.filter("_all", lambda d: d["rank"] < len(PHRASES)), lambda d: d["start"]))
    # In order of start, then longest, then rank: what ends no later than an
    # earlier detection lies inside it. Detections are taken in blocks, as each
    # step copies the list of those kept so far.
    reach = lambda kept, before: F.coalesce(-F.try_element_at(kept, F.lit(-1))["last"], before)

    def keep_outer(state: Column, i: Column) -> Column:
        block = F.slice(F.col("_all"), i, F.lit(BLOCK))
        kept = F.aggregate(block, none, lambda kept, d: F.when(
            reach(kept, state["reach"]) >= -d["last"], kept).otherwise(F.concat(kept, F.array(d))))
        return F.struct(F.concat(state["kept"], F.array(kept)).alias("kept"),
                        F.greatest(state["reach"], -F.array_min(F.transform(block, lambda d: d["last"]))).alias("reach"))

    start = F.struct(F.array().cast("array<array<struct<start:int,last:int,rank:int,label:string,sure:double>>>").alias("kept"),
                     F.lit(-1).alias("reach"))
    outer = F.when(F.size("_all") == 0, none).otherwise(F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.size("_all"), F.lit(BLOCK)), start, keep_outer, lambda s: s["kept"])))
    return (docs.withColumn("licenses", F.transform(outer, lambda d: d.withField("last", -d["last"])))
            .withColumn("phrase_labels", F.array_sort(F.array_distinct(F.transform(
                F.filter("_all", lambda d: d["rank"] < len(PHRASES)), lambda d: d["label"]))))
            .drop("_all", "_line"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document; ``score`` is how sure the surest
    detection is, 0 without one."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("licenses", lambda d: d["label"])))
    sure = F.coalesce(F.array_max(F.transform("licenses", lambda d: d["sure"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
                        F.array_min("phrase_starts").cast("long").alias("first_word"),
                        F.array_max("phrase_starts").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(labels, ",").alias("labels"), sure.alias("score"))
