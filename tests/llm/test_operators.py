"""The corpus operators on small made-up texts with odd rows, against plain versions where there is one."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railscope.llm import contamination, language, mixing, near_duplicates, quality, repeats, rules, shards, tokens, toxicity
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string"


def texts():
    """Made-up prose with copies, near copies, shared passages, periodic text, nulls and empty texts."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgäé", k=pick.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(pick.choices(words, k=pick.randint(1, 160))) for _ in range(40)]
    near = prose[0].split() * 3
    edited = [" ".join([*near[:i], "edit", *near[i + 1 :]]) for i in (5, 40, 90)]
    shared = " ".join(pick.choices(words, k=60))
    return [None, None, "", " \n\t", "one", "one", "a" * 450, "ab " * 300, *prose, *prose[:5], *edited,
            *(f"{text}\n{shared} {text}" for text in prose[5:9]), "Line of text\nLine of text\nother", "x" * 70_000]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, (None, "en", "de")[i % 3], (None, "b", "a", "é")[i % 4], 1, 7, "clash") for i, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select(frame.columns[0], *columns).collect()}


def test_repeated_passages(docs, rows):
    got = by_id(repeats.repeat_report(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == plain.repeats([row[:2] for row in rows])


def test_near_duplicates(docs, rows):
    assert by_id(near_duplicates.near_duplicate_groups(docs), "n_shingles", "component_id") \
        == plain.near_duplicates([row[:2] for row in rows])


def test_one_row_of_each_near_duplicate_group_stays_whatever_the_identifiers(spark):
    # Made-up words: ``linking`` is similar to both ends, which aren't similar to each other.
    words = [f"w{i}" for i in range(200)]
    left, linking, right = (" ".join(words[i : i + 120]) for i in (0, 10, 20))
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    held = [(3, a), (7, a), (7, b), (8, c), (8, c), (None, c), (None, "one"), (None, "one"), (20, left), (None, linking),
            (21, right), (30, None), (30, None)]
    docs = spark.createDataFrame([(*row, 1) for row in held], "doc_id long, text string, row int").repartition(3)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted([tuple(row[:2]) for row in kept.collect()], key=str) == sorted(
        [(3, a), (7, b), (8, c), (None, "one"), (20, left), (30, None), (30, None)], key=str)
    groups = [tuple(row) for row in near_duplicates.near_duplicate_groups(docs).select("doc_id", "component_id").collect()]
    assert sorted(groups, key=str) == sorted([(3, 3), (7, 3), (7, 7), (8, 8), (8, 8), (None, 8), (None, None), (None, None),
                                              (20, 20), (None, 20), (21, 20), (30, 30), (30, 30)], key=str)


def test_contamination_in_one_part_and_in_several(spark, docs, rows, monkeypatch):
    items = [(1, rows[10][1]), (2, "one"), (2, rows[12][1]), (3, None), (4, "!"), (None, rows[14][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.contamination([row[:2] for row in rows], items)
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert by_id(contamination.contamination_report(docs, benchmark), *columns) == expected
    monkeypatch.setattr(contamination, "PART_BYTES", 700)
    assert by_id(contamination.contamination_report(docs, benchmark), *columns) == expected


def test_contamination_tells_where_passages_stand(spark, monkeypatch):
    # Made-up items, one inside the other's end, written with other cases, signs and characters of several bytes.
    items = [(1, "é one two"), (2, "two three"), (3, "ten")]
    text = "Ünder 日本:  é, ONE\nTwo -- three! four (Ten)"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, "none"), (3, None)], "doc_id long, text string")
    for part_bytes in (contamination.PART_BYTES, 8):
        monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
        found = by_id(contamination.find_passages(docs, benchmark).select("doc_id", "passages.*"), "spans", "n_hit")
        assert [text[span.start : span.end] for span in found[1][0]] == ["é, ONE\nTwo -- three", "Ten"]
        assert found[1][1] == 5 and found[2] == found[3] == ([], 0)


def test_base_rules(docs, rows):
    got = by_id(rules.rule_report(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {row[0]: plain.base_rules(row[1]) for row in rows}


def test_shards_balance_and_keep_equal_texts_together(docs, rows):
    got = shards.shard_manifest(docs).collect()
    assert sorted(row.doc_id for row in got) == [row[0] for row in rows]
    where = {row.doc_id: row.shard for row in got}
    assert where[0] == where[1] == where[2] and where[4] == where[5]
    for shard in set(where.values()):
        slots = sorted(row.slot for row in got if row.shard == shard)
        assert slots == list(range(len(slots)))
    loads = np.zeros((400, 4), dtype=np.int64)
    loads[:, 0] = np.random.default_rng(1).integers(1, 10_000, 400)
    placed = np.bincount(shards.difference(loads)[:, 0], weights=loads[:, 0])
    assert np.ptp(placed) <= 5


def test_shards_are_even_across_blocks_beside_a_large_group_of_copies(spark, monkeypatch):
    # Made-up sizes: 31 blocks of texts, and copies of one text that are just under a fair share of all bytes.
    monkeypatch.setattr(shards, "MIN_BLOCK", 64)
    pick = random.Random(9)
    texts = [f"{i} " + "x" * int(pick.paretovariate(1.2) * 50 % 900) for i in range(2000)]
    copy = "y" * 799
    texts += [copy] * int(0.98 * sum(len(text) + 1 for text in texts) / 7 / 800)
    docs = spark.createDataFrame([(i, text, "own", "own") for i, text in enumerate(texts)], "doc_id long, text string, shard_of string, Shard string")
    got = shards.shard_manifest(docs).collect()
    held = np.zeros(8)
    for row in got:
        held[row.shard] += row.size
    assert len(got) == len(texts) and held.sum() == sum(len(text) + 1 for text in texts)
    assert np.ptp(held) <= max(len(text) + 1 for text in texts[:2000])
    assert len({row.shard for row in got if texts[row.doc_id] == copy}) == 1
    sharded = shards.with_shards(docs)
    assert sharded.columns == ["doc_id", "text", "shard_of", "shard"]
    assert {row.doc_id: row.shard for row in sharded.collect()} == {row.doc_id: row.shard for row in got}


@pytest.mark.parametrize("weight", [None, "score"])
def test_mix_equals_a_plain_sampler(spark, monkeypatch, weight):
    # Made-up sources: plain, full of symbols, tiny, without words, and one text repeated.
    monkeypatch.setattr(mixing, "SORTED_KEYS", 20)
    pick = random.Random(6)
    texts = [("plain", "word " * pick.randint(1, 40)) for _ in range(500)] + [("plain", "### " * 900)] + [
        ("signs", "#*% " * pick.randint(1, 40)) for _ in range(300)] + [("tiny", "one"), ("tiny", "one two"), ("void", None), (None, " "), (None, "a b")]
    rows = [(i, text, source, pick.choice([None, 0.0, 0.5, float("nan"), 3.0]), "own", "own") for i, (source, text) in enumerate(texts)]
    rows += [(1, *rows[1][1:])] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, mix_plan string, mix_copy string").repartition(3)
    got = mixing.mixture(docs, weight=weight).collect()
    keys = {row.doc_id: row.sample_key for row in mixing.mix_sources(docs, weight=weight)[0].collect()}
    source_of = {row[0]: row[2] for row in rows}
    for source in {row[2] for row in rows}:
        own = [row for row in got if source_of[row.doc_id] == source]
        size, target = sum(row["size"] for row in own), own[0].target
        epochs = int(target // size) if size else 0
        sizes = Counter()
        for row in own:
            sizes[keys[row.doc_id]] += row["size"]
        before, once_more = 0, set()
        for key in sorted(sizes):
            if target - epochs * size > 0 and before + sizes[key] / 2 <= target - epochs * size:
                once_more.add(key)
            before += sizes[key]
        assert sum(row.taken for row in own) == sum(row["size"] * (epochs + (keys[row.doc_id] in once_more)) for row in own)
        assert all(row.taken == row["size"] * (epochs + (keys[row.doc_id] in once_more)) for row in own)
    taken = mixing.mixed_documents(docs, weight=weight)
    assert taken.columns == docs.columns
    assert taken.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(row.taken for row in got)


def test_mix_reaches_its_targets(docs, rows):
    got = by_id(mixing.mixture(docs), "size", "source_size", "target", "taken")
    assert got == by_id(mixing.mixture(docs), "size", "source_size", "target", "taken")
    assert len(got) == len(rows)
    for source in {row[3] for row in rows}:
        own = [got[row[0]] for row in rows if row[3] == source]
        assert abs(sum(row[3] for row in own) - own[0][2]) <= max(row[0] for row in own)
        assert all(row[3] <= 3 * row[0] for row in own)
    assert sum({row[3]: got[row[0]][2] for row in rows}.values()) == pytest.approx(sum(row[0] for row in got.values()))


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_tokenizer(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    held = [*texts()[:20], "  two  spaces \n\n", "it's <|endoftext|> 12³ ½", "日本語 텍스트 \U0001f600", "ⴀ꟎ Ᲊ"]
    got = by_id(tokens.token_report(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string"), path), "n_tokens")
    tokenizer = tokens.Tokenizer.from_file(path)
    assert got == {i: (tokens.encoded_length(tokenizer, text or ""),) for i, text in enumerate(held)}


def test_quality_and_toxicity_learn_from_other_documents(spark):
    # Made-up lines: symbols mark bad text, and two invented insults mark toxic text.
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(60)]
    held, labels = [], []
    for i in range(240):
        bad, toxic = i % 4 == 0, i % 3 == 0
        lines = [" ".join(w + "###" * bad for w in pick.choices(words, k=9)) for _ in range(4)]
        held.append((i, "\n".join(lines) + " glorp snarf" * toxic))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*held, (900, None), (901, "")], "doc_id long, text string")
    labels_ = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = quality.quality_report(docs, labels_).where("held_out and doc_id < 900").collect()
    assert scored and all(row.predicted == int(row.doc_id % 4 != 0) for row in scored)
    graded = by_id(toxicity.toxicity_report(docs, labels_), "toxic")
    assert len(graded) == 242 and all(graded[i] == (i % 3 == 0,) for i in range(240))
    assert graded[900] == graded[901] == (False,)


def test_toxicity_knows_single_insults_and_new_forms_of_a_stem():
    # Made-up text: "glorp" is an insult, and so is every word that begins with "snarfo".
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]

    def text(kind):
        forms = ["snarfo" + "".join(pick.choices("ijklmn", k=6)) for _ in range(2)]
        return " ".join([*pick.choices(words, k=40), *(["glorp"] if kind == 1 else forms if kind == 2 else forms[:1] * (kind == 3))]).encode()

    kinds = [0, 1, 2, 0, 3, 0] * 60
    held, features = toxicity.text_features([text(kind) for kind in kinds])
    grading = toxicity.fit_grading(held, features, np.array([float(kind in (1, 2)) for kind in kinds]))
    chances = toxicity.grade_chances(grading, [text(kind) for kind in (0, 1, 2, 3)] + [b""])[:, 0]
    assert list(chances >= toxicity.REJECTED_FROM) == [False, True, True, False, False]


def test_toxicity_knows_rare_insults_beside_common_ones():
    # Made-up text: "glorp" is a common insult and "snarf" one that a tenth of the toxic texts hold.
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["snarf" if i % 100 == 0 else "glorp" if i % 10 == 0 else "" for i in range(1000)]
    held, features = toxicity.text_features([" ".join([*pick.choices(words, k=40), insult]).encode() for insult in insults])
    grading = toxicity.fit_grading(held, features, np.array([float(insult != "") for insult in insults]))
    new = [" ".join([*pick.choices(words, k=40), insult]).encode() for insult in ["snarf", "glorp", *[""] * 200]]
    assert list(toxicity.grade_chances(grading, new)[:, 0] >= toxicity.REJECTED_FROM) == [True, True, *[False] * 200]


def test_toxicity_keeps_every_telling_word():
    # Made-up text: 650 insults, each in six of the toxic texts.
    pick = random.Random(13)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = [f"qz{chr(97 + i // 26)}{chr(97 + i % 26)}w" for i in range(650)]
    held = [" ".join([*pick.choices(words, k=40), *([insults[(i + j) % 650] for j in range(0, 600, 100)] if i < 650 else [])])
            for i in range(8000)]
    owner, features = toxicity.text_features([text.encode() for text in held])
    grading = toxicity.fit_grading(owner, features, np.array([float(i < 650) for i in range(8000)]))
    assert len(grading.words) == 650
    new = [" ".join([*pick.choices(words, k=40), *insults[i : i + 6]]).encode() for i in range(645)]
    assert (toxicity.grade_chances(grading, new)[:, 0] >= toxicity.REJECTED_FROM).all()


def test_page_languages(spark):
    known = [(i, ("the house of and " if i % 2 else "der hund und das ") * 9, "en" if i % 2 else "de") for i in range(20)]
    pages = [(1, "http://a.example.de/x", '<html lang="de"><p>der hund und das</p>'), (2, "http://b.example.com", "<p>the house of and</p>"),
             (3, "http://a.example.de/y", ""), (4, None, None)]
    got = by_id(language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                            spark.createDataFrame(known, "doc_id long, text string, lang string")), "lang")
    assert len(got) == 4 and got[1] == ("de",) and got[2] == ("en",) and got[3] == ("de",)


def test_empty_tables(docs):
    none = docs.limit(0)
    for frame in (repeats.repeat_report(none), near_duplicates.near_duplicate_groups(none), rules.rule_report(none),
                  shards.shard_manifest(none), mixing.mixture(none)):
        assert frame.count() == 0


def test_pipeline_keeps_the_expected_documents(spark, tmp_path):
    # Made-up corpus: invented words, one invented insult, copies, and a made-up benchmark.
    pick = random.Random(17)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(4000)]

    def prose(count=80):
        return " ".join(pick.choices(words, k=count))

    item = prose(30)
    clean = [prose() for _ in range(60)]
    toxic = [f"{prose()} glorp {prose()}" for _ in range(60)]
    texts = [*clean, *toxic, clean[3], clean[3] + " more", f"{prose()} {item}", f"{item} {item}", None, ""]
    source = ["b" if i % 2 else "a" for i in range(len(texts))]
    docs = spark.createDataFrame([(i, text, source[i], "own", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string, mix_plan string, passages int").repartition(3)
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "source", "mix_plan", "passages", *(["shard"] if name == "sharding" else [])]
        docs = docs.cache()
        kept[name] = Counter(row.doc_id for row in docs.collect())
    everything = Counter(range(len(texts)))
    without_toxic = everything - Counter(range(60, 120))
    assert kept["toxicity"] == without_toxic
    assert kept["near duplicates"] == without_toxic - Counter([120, 121])
    assert kept["decontamination"] == without_toxic - Counter([120, 121, 122, 123])
    taken = {row.doc_id: row.taken // max(1, row.size) for row in mixing.mixture(
        spark.createDataFrame([(i, texts[i], source[i]) for i in kept["decontamination"]], "doc_id long, text string, source string")).collect()}
    assert {i: kept["mixing"][i] for i in taken if texts[i]} == {i: n for i, n in taken.items() if texts[i]}
    assert kept["sharding"] == kept["mixing"] and docs.select("shard").distinct().count() == 8


def test_pipeline_runs_on_odd_rows(spark, docs, sf001):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() > 0


def test_no_documents_at_all(spark, docs, sf001):
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf001).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity_report(docs, labels).where("toxic").count() == 0
    assert quality.quality_report(none, labels).count() == 0
