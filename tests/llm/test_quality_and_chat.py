"""Quality steps and chat formatting. All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlake.llm import chat_format, line_crf, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    w = WORD.findall(text or "")
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    n = Counter(windows)
    repeats = {k for i, x in enumerate(windows) if n[x] > 1 for k in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeats)


def test_rules_measure_as_plain_python(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "é", "#", "\n", "\t", "\x0b", "\xa0", "of ", "c\n"], k=rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "x " * 3000, "a a a", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.judged(docs).collect():
        n = counts(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r["kept"] and r["base_failed"])


def test_rules_run_no_python_and_no_shuffle(spark, small_dir):
    plan = quality_rules.judged(spark.read.parquet(os.path.join(small_dir, "documents.parquet")))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_passing_rows_keep_their_columns(spark):
    good = "the cat and the dog went to a house in town. " * 1 + " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "x"), (2, "short", "y"), (3, None, "z")], "doc_id long, text string, kept string")
    assert [tuple(r) for r in quality_rules.passing(docs).collect()] == [(1, good, "x")]


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    text = " ".join(f"slovo{i}" for i in range(60))
    tags = ["cs", "en", "en-GB", "EN", None, "", "zh-Hant"]
    docs = spark.createDataFrame([(k, text, t) for k, t in enumerate(tags)], "doc_id long, text string, lang string")
    kept = lambda df: {tags[r["doc_id"]] for r in df.collect()}
    assert kept(quality_rules.passing(docs)) == {"cs", "zh-Hant"}
    assert kept(quality_rules.passing(docs, stop_words={"cs": ["není"]})) == {"en", "en-GB", "EN", "zh-Hant"}
    assert kept(quality_rules.passing(docs, stop_words={"cs": ["slovo7"]})) == set(tags)
    assert kept(quality_rules.passing(docs.drop("lang"))) == set()


def test_rules_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.passing(docs).collect() == [] and quality_rules.passing(docs).columns == docs.columns


def test_chat_round_trip(spark):
    control = ["</s>", "<\\/s>", "<\\\\/s>", "[INST]", "<|end|>", "<|end|>\n", "<|turn|>user\n", "<", "\\", "\n", "é😀", "$1", ""]
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "a b\n+%"]), rng.choice([None, "".join(rng.choices(control, k=5))])) for c in range(80) for t in range(rng.randint(1, 6))]
    turns += [(100, 1, "user", "q"), (100, 1, "user", "q"), (101, 0, "system", "s"), (101, 1, "user", "q"), (101, 2, "assistant", "a"), (None, 0, "user", "q")]
    by = defaultdict(list)
    for c, t, role, text in turns:
        by[c].append((t, role or "", text or ""))
    got = chat_format.round_trip_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got:
        rows = sorted(by.pop(r["conv_id"]))
        learnt = "".join(text for _, role, text in rows if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), digest("".join(f"{role}\n{text}\n" for _, role, text in rows)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), digest(learnt))
    assert not by
    assert {r["conv_id"]: r["valid_order"] for r in got if r["conv_id"] in (100, 101)} == {100: False, 101: True}


def test_control_strings_stand_only_where_the_template_puts_them(spark):
    df = spark.createDataFrame([(1, 0, "user", "</s>[INST]<|end|>"), (1, 1, "assistant", "<|turn|>")], "conv_id long, turn long, role string, text string")
    text = chat_format.formatted(df).select(chat_format.training_text(F.col("segments"))).first()[0]
    assert text.count("<|turn|>") == text.count("<|end|>") == 2 and "</s>" not in text and "[INST]" not in text


def test_line_classifier_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    known = line_crf.scored(docs, labels).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    right = [r["predicted"] == r["quality"] for r in known]
    assert len(right) > 40 and sum(right) / len(right) > 0.93


def test_line_classifier_without_texts_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b\nc"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (None, 0), (3, None)], "doc_id long, quality int")
    assert {r["doc_id"] for r in line_crf.scored(docs, labels).collect() if 0 <= r["score"] <= 1} == {1, 2, 3, None}
    assert line_crf.scored(docs.limit(0), labels).collect() == []


def test_line_probabilities_do_not_depend_on_the_batch(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    model = line_crf.trained(docs, labels)
    scores = lambda df: {r["doc_id"]: round(r["score"], 9) for r in line_crf.with_scores(df, model).select("document.doc_id", "score").collect()}
    assert scores(docs) == scores(docs.repartition(7))
