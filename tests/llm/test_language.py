"""Language identification: exact code lengths against a plain version, and accuracy on documents held out from learning."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starmart.llm import language_id
from starmart.llm.language_id import ORDER
from starmart.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string, held_out int, rate int, gram string"


def plain_bits(texts, text):
    """Bits of ``text`` after learning from ``texts``, byte by byte."""
    followers = defaultdict(Counter)
    for t in texts:
        data = bytes(ORDER) + t.encode()
        for i in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                followers[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, bytes(ORDER) + text.encode()
    for i in range(ORDER, len(data)):
        for length in range(ORDER, -1, -1):
            seen = followers.get(data[i - length : i])
            if seen is None:
                continue
            size = seen.total() + len(seen)
            if data[i] in seen:
                bits += math.log2(size / seen[data[i]])
                break
            bits += math.log2(size / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_plain_version(monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW", 7)  # texts cross many windows
    known = {"a": ["the cat sat on the mat", "", "a hat"], "b": ["le chat été là", "éé"]}
    langs, grams, times = [], [], []
    for i, texts in enumerate(known.values()):
        found, counts = np.unique(np.concatenate([g for _, g in language_id.contexts(pa.array(texts))]), return_counts=True)
        langs.append(np.full(len(found), i)), grams.append(found), times.append(counts)
    trees = language_id.ContextTrees(list(known), *map(np.concatenate, (langs, grams, times)))
    texts = ["the chat", "", "x", "été à la hat 日本", "the cat sat on the mat"]
    want = [[plain_bits(known[lang], t) for lang in known] for t in texts]
    assert np.allclose(language_id.code_lengths(pa.array(texts), trees), want)


def test_held_out_documents(spark, small):
    docs = read_table(spark, small, "documents")
    got = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in got["doc_id"]]).all()
    unseen = got[got["held_out"]]
    assert len(unseen) > 100 and (unseen["lang"] == unseen["lang_pred"]).mean() > 0.98
    assert got["score"].between(0, 1).all()


def test_odd_documents(spark):
    text = {"en": "the house by the river was old and the garden was green ", "de": "das alte haus am fluss war klein und der garten war sehr schön "}
    rows = [(i, text[lang] * 3, lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, None, "en"), (101, "12 + 3 !", "de"), (102, "", None), (None, text["de"], None), (103, text["en"] * 40_000, None), rows[0]]
    docs = spark.createDataFrame([(*r, "s", 1, 2, "g") for r in rows], SCHEMA)
    got = language_id.identify_languages(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got}
    assert by_id[100] == by_id[101] == by_id[102] == ("und", 0.0)
    assert by_id[None][0] == "de" and by_id[103] == ("en", 1.0)
    unlabelled = language_id.identify_languages(docs.where("lang IS NULL")).collect()
    assert {(r["lang_pred"], r["score"]) for r in unlabelled} == {("und", 0.0)}
    assert language_id.identify_languages(docs.limit(0)).count() == 0
