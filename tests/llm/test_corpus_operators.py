"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from snapmart.llm import decision_list, gru, similar, stages
from snapmart.llm.chat import format_examples, read_back, read_turns
from snapmart.llm.language_model import score_documents
from snapmart.llm.mixing import mix_sources
from snapmart.llm.nearest import nearest
from snapmart.llm.packing import differencing, pack_documents
from snapmart.llm.quality import judge_quality, text_counts
from snapmart.llm.repeats import remove_repeats
from snapmart.llm.toxicity import score_toxicity
from snapmart.llm.url_filter import judge_addresses

from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def _texts():
    """Made-up texts: passages shared, doubled, edited, periodic, long, blank and missing."""
    rng = np.random.default_rng(5)

    def prose(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 3000, n))
    shared, base = prose(40), prose(300)
    edited = base.split()
    edited[100] = "Other"
    rows = [(1, base), (2, " ".join(edited)), (3, base), (4, prose(50) + "\n" + shared + " é" + prose(9)),
            (5, shared + "\t" + prose(30)), (6, "a " * 60), (7, "b a " + "a " * 30), (8, ""), (9, None),
            (10, " \n\t "), (11, "Two words"), (12, "two WORDS"), (None, shared), (1, base),
            (13, prose(4000)), (14, "x" * 5000), (15, " ".join(shared.split()[:13])),
            (16, " ".join(shared.split()[:12]))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), "doc_id long, text string").repartition(3)


def _empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeats_equal_brute_force(spark, docs, monkeypatch):
    rows, k = _texts(), 13
    first = {}
    split = [re.findall(WORD, text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, split, strict=True):
        for j in range(len(words) - k + 1 if doc_id else 0):
            key = tuple(words[j:j + k])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for (doc_id, _), words in zip(rows, split, strict=True):
        gone = set()
        for j in range(len(words) - k + 1 if doc_id else 0):
            if first[tuple(words[j:j + k])] < doc_id:
                gone |= set(range(j, j + k))
        want.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    for size in (2000, 8 << 20):
        monkeypatch.setattr("snapmart.llm.packed.slice_documents.__defaults__", (size,))
        found = remove_repeats(docs.withColumn("n_words", F.lit("clash")))
        got = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join(re.findall(WORD, r["text"] or "")))
               for r in found.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeats(_empty(spark)).count() == 0


def test_similar_documents_equal_brute_force(spark, docs, monkeypatch):
    rows = _texts()
    sets = []
    for _, text in rows:
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if rows[a][0] and rows[b][0] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(lambda: math.inf)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        least[g] = min(least[g], doc_id or math.inf)
    want = sorted(((d, len(s), least[g] if d else None)
                   for g, s, (d, _) in zip(group, sets, rows, strict=True)), key=str)
    for block in (2, 1000):
        monkeypatch.setattr(similar, "BLOCK_ROWS", block)
        assert _rows(similar.similar_documents(docs.withColumn("node", F.lit(1)))) == want
    assert similar.similar_documents(_empty(spark)).count() == 0


def test_letters_from_one_template_are_compared_in_small_groups(spark, monkeypatch):
    # Made-up letters: a shared template and an ending of their own; every tenth repeats the
    # ending of the letter before it but for the last word.
    template = " ".join(f"t{k}" for k in range(100))

    def ending(n):
        source = n - 1 if n % 10 == 0 else n
        return " ".join(f"e{source}x{k}" for k in range(15)) + f" last{n}"
    search = similar._search

    def limited(percent, answers_only):
        inner = search(percent, answers_only)

        def run(table):
            if table.num_rows > 100:
                raise ValueError(f"{table.num_rows} sets in one group")
            return inner(table)
        return run
    monkeypatch.setattr(similar, "_search", limited)
    monkeypatch.setattr(similar, "BLOCK_ROWS", 20)
    letters = spark.createDataFrame([(n, f"{template} {ending(n)}") for n in range(1, 401)],
                                    "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar.similar_documents(letters).collect()}
    assert got == {n: n - 1 if n % 10 == 0 else n for n in range(1, 401)}


def test_connect_finds_every_component():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(100) < 0.12, rng.integers(1000, 1200, 100), base)).astype(np.uint64)
            for _ in range(60)]
    _, group = similar.connect(sets, 80)
    want = list(range(60))
    for a in range(60):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                want = [want[b] if g == want[a] else g for g in want]
    assert len(set(zip(group, want, strict=True))) == len(set(group)) == len(set(want))


def test_nearest_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(n, [float(x) for x in rng.normal(size=6)]) for n in range(250)]
    vectors += [(300 + n, vectors[100][1]) for n in range(15)]
    odd = [(400, None), (401, []), (402, [1.0, None, 0.0]), (403, [math.nan] * 6),
           (404, [math.inf] * 6), (None, [1.0] * 6), (500, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    want = []
    whole = {n: [math.floor(1024 * x) for x in v] for n, v in vectors}
    for q in [n for n in whole if n % 100 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), n)
                        for n, v in whole.items() if n != q)
        want += [(q, rank, n, -s) for rank, (s, n) in enumerate(scores[:10], 1)]
    assert _rows(nearest(table, "vec_id % 100 = 0")) == sorted(want, key=str)
    assert nearest(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_vectors_are_not_copied_for_each_group_of_queries(spark, monkeypatch):
    monkeypatch.setattr("snapmart.llm.nearest.QUERY_ROWS", 10)
    table = spark.range(600).selectExpr("id AS vec_id", "array(cast(id % 7 AS double), 1D) AS embedding")
    found = nearest(table, "vec_id % 2 = 0", 3)
    assert found.count() == 900
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    packed = [n for n, line in enumerate(plan) if "_pack_blocks" in line]
    assert packed
    for n in packed:  # between the blocks and the join that they enter, no row is multiplied
        join = max(m for m in range(n) if "Join" in plan[m])
        assert not any("Generate" in line for line in plan[join:n])


def test_longest_address_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/1", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://B.A.org/x/12?q", "https://a.org/x/", "http://xa.org/x/1", "http://org", "a.org/x/1",
            None, "http://a.com/#x://org/", "http://a.org/x/1", "http://a.org/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in judge_addresses(pages, rules, otherwise="ask").collect()}
    assert got == {
        0: ("b.a.org", "/x/12", "a.org/x/1", "block"), 1: ("a.org", "/x/", "org/", "allow"),
        2: ("xa.org", "/x/1", "org/", "allow"), 3: ("org", "", None, "ask"), 4: ("", "", None, "ask"),
        5: ("", "", None, "ask"), 6: ("a.com", "/", None, "ask"), 7: ("a.org", "/x/1", "a.org/x/1", "block"),
        8: ("a.org", "/x/1", "a.org/x/1", "block")}
    assert judge_addresses(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] <\\/s>"), (1, 1, "assistant", "[/INST]<"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (1, 4, "user", "bye"), (2, 0, None, "alone"), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = format_examples(table)
    assert examples.where("conv_id = 1").count() == 3
    read = {r["conv_id"]: [tuple(t) for t in r["t"]]
            for r in examples.where("final").select("conv_id", read_turns(F.col("text")).alias("t")).collect()}
    assert read == {c: [(role or "", text or "") for conv, _, role, text in turns if conv == c]
                    for c in (1, 2, None)}
    counts = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in read_back(examples).collect()}
    assert counts == {1: (5, 8), 2: (1, 0), None: (1, 1)}
    assert read_back(format_examples(table.limit(0))).count() == 0


def test_packing_covers_every_token_once(spark, docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = Counter()
    for doc_id, text in _texts():
        ids = coder.encode(text or "", add_special_tokens=False).ids + [1]
        want.update((doc_id, n, i) for n, i in enumerate(ids))
    pieces = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=256).collect()
    got, sequences = Counter(), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        got.update((p["doc_id"], p["start"] + n, int(i)) for n, i in enumerate(ids))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert got == want
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert pack_documents(_empty(spark), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_differencing_balances():
    sizes = np.random.default_rng(2).integers(1, 1000, 200).tolist()
    sums = np.bincount(differencing(sizes, 8), sizes, 8)
    assert sums.sum() == sum(sizes) and np.ptp(sums) <= 5


def test_text_counts_equal_brute_force(docs):
    want = []
    for doc_id, text in _texts():
        words = re.findall(WORD, text or "")
        windows = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        twice = {i for j in range(len(words) - 4) if windows[tuple(words[j:j + 5])] > 1 for i in range(j, j + 5)}
        want.append((doc_id, len(words), sum(map(len, words)), len(twice)))
    got = text_counts(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words")
    assert _rows(got) == sorted(want, key=str)


def test_quality_rules_hold_on_other_rows(spark):
    def text(n):
        mark = "$$$" if n % 4 == 0 else ""
        return " ".join(f"word{n * k % 97}{mark}" for k in range(1, 40))
    docs = spark.createDataFrame([(n, text(n)) for n in range(1, 400)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    found = judge_quality(docs, labels).where("NOT base_failed AND doc_id >= 200")
    assert found.where(F.col("kept") != (F.col("doc_id") % 4 != 0)).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("kept != (NOT base_failed)").count() == 0
    assert decision_list.first_match([]) is not None


def test_toxic_texts_are_found_among_held_out_rows(spark):
    # Made-up words stand for insults; every third text holds one.
    def text(n):
        return " ".join(f"calm{n * k % 89}x" for k in range(1, 30)) + (f" grumbol{n % 5}" if n % 3 == 0 else "")
    rows = [(n, text(n)) for n in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, labels)
    assert found.where("doc_id < 600 AND predicted != int(doc_id % 3 = 0)").count() == 0
    assert found.where("doc_id >= 600 AND predicted = 0 AND score BETWEEN 0 AND 1").count() == 2
    assert score_toxicity(docs, labels.limit(0)).where("predicted = 0").count() == 602


def test_likelihoods(spark, docs):
    found = score_documents(docs, "doc_id % 2 = 0").collect()
    counts = Counter()
    split = [(d, [*re.findall(WORD, (t or "").lower()), None]) for d, t in _texts()]
    for doc_id, tokens in split:
        counts.update(tokens if doc_id and doc_id % 2 == 0 else [])
    below = counts.total() + len(counts) + 1
    want = sorted(((d, len(t), sum(w in counts for w in t),
                    round(sum(math.log10((counts[w] + 1) / below) for w in t), 3)) for d, t in split), key=str)
    assert sorted(((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found),
                  key=str) == want
    assert all(r["score"] < 0 for r in found)
    assert score_documents(_empty(spark), "true").count() == 0


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(4)
    weights = {k: v.astype(float) for k, v in gru.fresh().items()}
    seen, next_, state = rng.integers(0, 5, (4, 3)), rng.integers(0, 5, (4, 3)), rng.normal(size=(3, gru.HIDDEN))
    grad = gru.gradients(weights, seen, next_, state)[0]
    for name, value in weights.items():
        at = (0, 1)
        losses = []
        for step in (1e-5, -1e-5):
            value[at] += step
            losses.append(gru.gradients(weights, seen, next_, state)[2])
            value[at] -= step
        assert math.isclose((losses[0] - losses[1]) / 2e-5, grad[name][at], abs_tol=1e-6)


def test_gradients_of_words_within_classes_match_differences():
    rng = np.random.default_rng(6)
    width, first = 3, gru.GROUPED
    weights = {k: rng.normal(0, 0.3, v.shape) for k, v in gru.fresh(first + 2, width).items()}
    tokens = np.array([0, width, *range(first * width, (first + 2) * width)])
    seen, next_ = rng.choice(tokens, (5, 8)), rng.choice(tokens, (5, 8))
    state = rng.normal(size=(8, gru.HIDDEN))
    grad = gru.gradients(weights, seen, next_, state)[0]
    for name, value in weights.items():
        for at in ((0, 0), (value.shape[0] - 1, value.shape[1] - 1)):
            losses = []
            for step in (1e-5, -1e-5):
                value[at] += step
                losses.append(gru.gradients(weights, seen, next_, state)[2])
                value[at] -= step
            assert math.isclose((losses[0] - losses[1]) / 2e-5, grad[name][at], abs_tol=1e-6)


def test_context_tells_words_of_one_class_apart(spark):
    # Made-up texts: "king" follows "old" and "ring" follows "gold", among 70 more frequent words.
    rng = np.random.default_rng(8)

    def text(pairs):
        common = [f"c{k}" for k in rng.permutation(np.repeat(np.arange(70), 2))]
        return " ".join(w for k, c in enumerate(common) for w in ((c, pairs[k // 2 % 2]) if k % 2 else (c,)))
    right, wrong = ("old king", "gold ring"), ("old ring", "gold king")
    rows = [(n, text(right)) for n in range(1000)]
    rows += [(1000, " ".join(right * 20)), (1001, " ".join(wrong * 20))]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 1000")
    score = {r["doc_id"]: r["score"] for r in found.where("doc_id >= 1000").collect()}
    assert score[1000] > score[1001] + 1


def test_sources_reach_their_weights(spark):
    # One source holds most rows; "c" cannot fill its share, which goes to its sibling first.
    rows = [(n, "x", "a" if n % 10 else "b") for n in range(3000)] + [(n, "y", "c") for n in range(3000, 3100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string")
    got = {r["source"]: r["n"] for r in mix_sources(
        docs, ["lang", "source"], "10", budget_share=0.3, max_epochs=2).groupBy("source").agg(
            F.sum("n_tokens").alias("n")).collect()}
    assert got == {"a": 3650, "b": 3650, "c": 2000}
    assert mix_sources(docs.limit(0), ["lang"], "10").count() == 0


def test_small_languages_are_repeated_and_no_document_goes(spark):
    # Made-up documents of ten words: 600 in one language, 150, 150 and 100 in the others.
    langs = ["en"] * 600 + ["de"] * 150 + ["fr"] * 150 + ["es"] * 100
    text = " ".join(["word"] * 10)
    docs = spark.createDataFrame([(n, lang, f"s{n % 2 * (n % 3)}", text) for n, lang in enumerate(langs)],
                                 "doc_id long, lang string, source string, text string")
    mixed = stages.balance_sources(spark, docs, "").collect()
    assert {r["doc_id"] for r in mixed} == set(range(1000))
    assert max(Counter(r["doc_id"] for r in mixed).values()) <= 4
    got = Counter(r["lang"] for r in mixed)
    assert got["en"] == 600 and got["es"] == 400
    assert abs(got["de"] - 500) <= 3 and abs(got["fr"] - 500) <= 3
