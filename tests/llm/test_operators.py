"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm import archives, contamination, language, line_chunks, mixing, near_duplicates
from hearth.llm import quality, rans, token_files, toxicity, vector_search
from hearth.llm.components import connected_components

# Made-up texts for the tests.
LINE = "the quick brown fox jumps over the lazy dog near the old river bank today"
ROWS = [(1, LINE, "en", "a"), (2, LINE, "en", "a"), (3, None, "en", None), (4, "", None, "b"),
        (5, "... !!", "de", "b"), (None, "kurz", "de", "a"), (7, LINE + " again", None, "c"),
        (8, "lang " * 30_000, "de", "c"), (8, "lang " * 30_000, "de", "c")]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Rows with nulls, copies, empty and long texts, and an extra column."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return frame.withColumn("size", F.lit("extra"))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, small):
    found = language.document_languages(spark, small)
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_language_of_odd_rows(odd_rows):
    model = language.learn_languages(odd_rows)
    found = {(r["doc_id"], r["lang_pred"]) for r in
             language.identify_language(odd_rows, model).collect()}
    assert {(3, "und"), (4, "und"), (5, "und"), (1, "en"), (8, "de"), (None, "de")} <= found
    nothing = language.learn_languages(odd_rows.limit(0))
    assert nothing.predict("some words") == ("und", 0.0)


def test_archives_round_trip(spark, scratch):
    shared = "<p>" + "x" * 2000
    pages = [(1, "u", shared), (2, "u\r\nv", shared), (3, None, None), (4, "u", "ü"), (5, "u", "ü")]
    path = f"{scratch}/archives"
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                            path)
    found = {r["page_id"]: r for r in archives.read_archives(spark, path).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert found[page_id]["payload_bytes"] == len(payload)
    assert (found[1]["record_type"], found[1]["refers_to"]) == ("revisit", 2)
    assert [found[i]["record_type"] for i in (2, 3, 4, 5)] == ["response"] * 4


def test_damaged_records_are_found():
    record = archives._record(1, "u", b"body", hashlib.sha1(b"body").hexdigest(), 4, None, "d")
    assert archives.parse_record(record)[-1] == b"body"
    for broken in (record[:-5], record.replace(b"body", b"bady"), b"x" + record,
                   record.replace(b"WARC-Date", b"Some-Date")):
        with pytest.raises(ValueError):
            archives.parse_record(broken)
    frames = b"".join(archives._frames(iter([record] * 3)))
    assert list(archives.read_frames(frames)) == [record] * 3
    with pytest.raises(ValueError):
        list(archives.read_frames(frames[:-4]))


def test_shared_lines_stay_once(spark):
    passage = "\n".join(f"{i} {LINE}" for i in range(12))
    rows = [(1, f"own start\n{passage}\nown end"), (2, passage), (3, None), (4, ""),
            (5, "one\ntwo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found[1] == rows[0][1] and found[3] is None and found[4] == "" and found[5] == rows[4][1]
    assert len(found[2]) < len(passage) / 2
    chunks = docs.select("text", line_chunks.line_chunks().alias("chunks")).where("text is not null")
    assert all("\n".join(r["chunks"]) == r["text"] for r in chunks.collect())


def _without_shared_runs(texts):
    """Brute force: every run of two lines and eight words that occurred before goes."""
    seen, left = {}, []
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i + 2, len(lines) + 1):
                if len(" ".join(lines[i:j]).split()) >= 8:
                    doc, start = seen.setdefault(tuple(lines[i:j]), (number, i))
                    if (doc, start) != (number, i):
                        gone |= set(range(max(i, start + j - i) if doc == number else i, j))
        left.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return left


def test_shared_runs_go_whole(spark):
    # Made-up lines: few different ones, short and long, so that runs of all sizes repeat.
    rng = np.random.default_rng(3)
    pool = ["a", "b c", "d e f", "g h i j k", LINE, f"{LINE} more"] + [f"x{i} y z" for i in range(9)]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 12))) for _ in range(150)]
    texts += [f"own {i}\nfirst {LINE}\nsecond {LINE}\nrest {i}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _without_shared_runs(texts)
    assert found[151] == "own 1\nrest 1"


@pytest.mark.parametrize("block", [40, 8192])
def test_nearest_rows_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATES", block)
    monkeypatch.setattr(vector_search, "QUERIES", max(2, block // 20))
    monkeypatch.setattr(vector_search, "SLICE", 16)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 8)) * rng.exponential(size=(300, 1))).tolist()
    vectors[7], vectors[8], vectors[20] = None, [None] * 8, vectors[21]
    vectors[9] = [float("inf")] * 8
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = vector_search.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    ids = [i for i in range(300) if i not in (7, 8, 9)]
    whole = np.floor(np.array([vectors[i] for i in ids], np.float32).astype(float) * 256)
    expected = []
    for i in range(0, 300, 50):
        scores = whole @ whole[ids.index(i)]
        best = sorted((-s, k) for s, k in zip(scores, ids, strict=True) if k != i)[:5]
        expected += [(i, rank + 1, k, int(-s)) for rank, (s, k) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_inner_products(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [0, 1, rans.LANES + 1, 2 * rans.LANES * rans.CHECKPOINT_ROWS + 5])
def test_coded_ids_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 50_000).astype(np.uint32)
    names, counts = np.unique(np.append(ids, 3), return_counts=True)
    table = rans.Frequencies.from_bytes(rans.Frequencies.from_counts(names, counts).to_bytes())
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    step = rans.LANES * rans.CHECKPOINT_ROWS
    assert (rans.decode(block, table, 1, 2) == ids[step:2 * step]).all()
    with pytest.raises(ValueError):
        rans.decode(block[:-1], table)


def test_token_files_hold_the_tokenizers_ids(spark, odd_rows, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    more = spark.createDataFrame([(20, " a  b\n c, d.\n\ne's <|endoftext|> f"), (21, "x ")],
                                 "doc_id long, text string")
    docs = odd_rows.select("doc_id", "text").unionByName(more)
    token_files.write_tokens(docs, f"{scratch}/tokens", file)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    rows = sorted(docs.collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, expected in zip(found, rows, strict=True):
        ids = tokenizer.encode(expected["text"] or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"]) == (expected["doc_id"], start)
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_known_words_are_not_encoded_again_with_other_marks_or_lines():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    with open(file, encoding="utf-8") as source:
        encoder = token_files.Encoder({"json": source.read()})
    asked, words = [], encoder._words
    encoder._words = lambda new: asked.extend(new) or words(new)
    # Words made up for the test.
    texts = [" Größe thouinor", " Größe%% thouinor.", " thouinor.\nGröße, Größe##\nthouinor$ 1\n2 a'b\nc"]
    tokenizer = Tokenizer.from_file(file)
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert sorted(asked) == ["\nGröße", "\nthouinor", "Größe", "thouinor"]


def test_known_pieces_are_not_encoded_again_in_other_combinations():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    with open(file, encoding="utf-8") as source:
        encoder = token_files.Encoder({"json": source.read()})
    tokenizer, asked, encode, words = Tokenizer.from_file(file), [], encoder._encode, encoder._words
    encoder._encode = lambda new: asked.extend(new) or encode(new)
    encoder._words = lambda new: asked.extend(new) or words(new)
    # Words made up for the test.
    for text in ("Größe-thouinor 17 thouinor", "thouinor-Größe 17-thouinor-thouinor", "Größe 17Größe thouinor-"):
        asked.clear()
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert asked == []


def test_texts_with_any_white_space_and_marks_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    with open(file, encoding="utf-8") as source:
        encoder = token_files.Encoder({"json": source.read()})
    # Texts made up for the test, of characters at which a tokenizer may or may not cut.
    parts = [*" \n\t\r'.-a1", "  ", "\n \n", "'s", "é", "à", "ė", "×", "÷", "µ", "²", "р", "中", "“", "\u0301",
             "\x85", "\xa0", "\u2003", "\u2028", "\u3000", " the", "\nThe", "<|endoftext|>"]
    texts = ["".join(np.random.default_rng(n).choice(parts, n % 40)) for n in range(4000)]
    found = Tokenizer.from_file(file).encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in found]


def test_sources_come_near_their_targets(spark, small):
    found = mixing.source_mix(spark, small).toPandas()
    docs = spark.read.parquet(f"{small}/documents.parquet").toPandas()
    rows = found.merge(docs, on="doc_id")
    groups = rows.groupby("source")
    off = (groups["taken"].sum() - groups["target"].first()).abs()
    assert (off <= 1.5 * groups["size"].max()).all()
    assert rows["taken"].sum() <= rows["size"].sum()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert abs(groups["target"].first().sum() - rows["size"].sum()) < 1e-3


def test_mix_of_odd_rows(odd_rows):
    mixed = mixing.mixed_documents(odd_rows)
    assert mixed.columns == odd_rows.columns and mixed.where("text is null").isEmpty()
    assert mixing.mix_sources(odd_rows).count() == len(ROWS)
    assert mixing.mix_sources(odd_rows.limit(0)).count() == 0


def test_toxic_documents_are_dropped(spark):
    # Made-up abuse: the last words mark a text as toxic.
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, 40)) + (" vilestuff" if i % 5 == 0 else "")
             for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0), int(i % 5 == 0)) for i in range(300)],
                                   "doc_id long, low_quality int, toxic int")
    models = toxicity.train_chain(docs, labels, toxicity.CATEGORIES)
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, models).collect()}
    assert kept == {i for i in range(400) if i % 5} | {900}
    assert toxicity.train_chain(docs, labels.limit(0), toxicity.CATEGORIES) == []
    scored = toxicity.score_categories(docs, [], toxicity.CATEGORIES)
    assert scored.agg(F.max("toxic")).first()[0] == 0


def test_near_duplicates_against_all_pairs(spark, small):
    found = {r["doc_id"]: r["class_id"] for r in
             near_duplicates.document_classes(spark, os.path.join(small, "../sf0.001")).collect()}
    docs = spark.read.parquet(f"{small}/../sf0.001/documents.parquet").collect()
    shingles = {r["doc_id"]: near_duplicates._shingles(r["text"]) for r in docs}
    group = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in shingles:
            if a < b and near_duplicates.similarity(shingles[a], shingles[b]) >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert found == group


def test_one_document_of_a_class_stays(odd_rows):
    kept = near_duplicates.drop_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 8]
    assert near_duplicates.drop_near_duplicates(odd_rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_quality_of_held_out_documents(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = found.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.97
    assert quality.score_quality(found.withColumn("text", F.lit("x")), None).count() == found.count()


def test_quality_of_odd_rows(spark, odd_rows):
    # Made-up texts: good ones are prose, bad ones are symbols.
    docs = spark.createDataFrame([(i, LINE if i % 2 else "### $$ %%") for i in range(60)]
                                 + [(60, None), (61, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, 0), (61, None), (99, 1)],
                                   "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    rows = odd_rows.withColumn("score", F.lit("clash")).withColumn("measures", F.lit(1))
    found = quality.score_quality(rows, model).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(row[0]) for row in ROWS)
    assert all(0 <= r["score"] <= 1 for r in found)
    scores = {}
    for r in found:
        scores.setdefault(r["doc_id"], set()).add(r["score"])
    # Copies score alike, and so do null and empty texts.
    assert scores[1] == scores[2] and scores[3] == scores[4] and len(scores[8]) == 1
    assert min(scores[1]) > 0.5
    assert quality.score_quality(rows.limit(0), model).count() == 0
    assert quality.train_quality(docs.limit(0), labels) is None
    assert quality.train_quality(docs, labels.limit(0)) is None


def test_equally_likely_languages_and_no_documents(spark):
    # Made-up words, as frequent in one language as in the other.
    learned = spark.createDataFrame([("same words", "xb"), ("same words", "xa")],
                                    "text string, lang string")
    model = language.learn_languages(learned)
    assert model.predict("same words") == ("xa", 0.5)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language.identify_language(none, model).count() == 0


def _passages(text, windows):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, items = set(), set()
    for window, owners in windows.items():
        for i in range(len(words) - len(window) + 1):
            if tuple(words[i:i + len(window)]) == window:
                hit |= set(range(i, i + len(window)))
                items |= owners
    return len(words), len(hit), sorted(map(str, items))


def test_benchmark_passages_against_all_windows(spark, odd_rows):
    items = [(1, LINE), (2, "Lazy DOG"), (3, None), (4, "!"), (2, "kurz"), (10, LINE + " extra")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict = {}
    for item, text in items:
        words = (text or "").lower().replace("!", "").split()
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    found = contamination.mark_contamination(odd_rows, benchmark)
    for row in found.collect():
        assert (row["n_words"], row["n_hit"], row["items"]) == _passages(row["text"], windows)
    clean = contamination.clean_documents(odd_rows, benchmark)
    full = {window: owners for window, owners in windows.items() if len(window) == 10}
    expected = [row for row in odd_rows.collect() if not _passages(row["text"], full)[1]]
    assert sorted(clean.collect(), key=repr) == sorted(expected, key=repr)
    assert "kurz" in [row["text"] for row in expected]  # a short item, reported but kept
    assert contamination.clean_documents(odd_rows, benchmark.limit(0)).count() == len(ROWS)


def test_pipeline(spark, small):
    listed = corpus_pipeline.run(spark, small)
    assert listed.count() > 500 and listed.where("n_tokens < 1").isEmpty()
