"""Tokens, extraction, quality, toxicity, secrets, chat and mixing on small
texts made up for the tests; credentials and chat turns are invented."""

import os
import random
import re
import sys

import numpy as np
import pytest

from loomkit.llm import bloom, bpe, chat, mixing, quality, secret_scan, token_counts, toxicity

TEXTS = [None, "", " \n ", "Hello  World's café <|endoftext|> 12", "ΑΣ a\x1cb 🙂 é́", "ab" * 4000,
         "the " * 30_000, "<|endoftext|>", "don't 'll ½ ²"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_tokenizer_file()


def test_bpe_equals_the_tokenizers_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    random.seed(2)
    long = ["".join(random.choices(a, k=3000)) for a in ("ab", "aeinorst", "haa", "àéß")]
    texts = TEXTS + long
    for row in bpe.encode_documents(docs_of(spark, texts), tokenizer_file).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs_of(spark, ["x"]).limit(0), tokenizer_file).count() == 0


def test_bpe_decodes_to_readable_text(tokenizer_file):
    own = bpe.WordBpe(tokenizer_file)
    assert "".join(own.decode(own.encode("Crème 🙂 brûlée<|endoftext|>"))) == "crème 🙂 brûlée <|endoftext|>"


def test_remembered_words_share_their_ids(tokenizer_file):
    own = bpe.WordBpe(tokenizer_file)
    texts = ["strawberries", "Strawberries", "blackberries strawberries,"]
    for text in texts:
        list(own.encode(text))
    remembered = [i for ids in [*own.words.values(), *own.parts.values()] for i in ids]
    assert len({id(i) for i in remembered}) == len(set(remembered))
    assert own.words["strawberries"] is own.words["Strawberries"]


def test_remembered_words_are_packed(tokenizer_file):
    own = bpe.WordBpe(tokenizer_file)
    ids = own.encode("strawberries, strawberries blackberries")
    assert b"".join(own.words[w] for w in ("strawberries,", "strawberries", "blackberries")) == ids.tobytes()
    assert sum(map(sys.getsizeof, own.words.values())) <= 4 * len(ids) + 40 * len(own.words)


def test_token_counts_equal_a_unigram_model(spark, tokenizer_file):
    from tokenizers import Tokenizer, models

    scores = token_counts.piece_scores(token_counts.default_model_file())
    library = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    words = "tokenisation tokens token to t internationalisation déjà aaaaaaaaaaaaaaa".split()
    rows = token_counts.count_tokens(docs_of(spark, [*words, None, " ".join(words)]),
                                     token_counts.default_model_file()).orderBy("doc_id").collect()
    want = [len(library.encode("▁" + w).ids) for w in words]
    assert [r["n_tokens"] for r in rows] == [*want, 0, sum(want)]


def test_surface_counts():
    text = "a b c a b c d\nsame #line\nsame #line\n\n\n"
    words = text.encode().split()
    # "a b c" and "same #line same"-like windows are compared over the whole text.
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    got = quality.surface(text, words, quality.WordHashes())
    assert got == (11, len(re.sub(r"\s", "", text)), 2, 1, len(covered))


def test_quality_tells_junk_from_text(spark):
    random.seed(4)
    good, bad = [f"w{i}" for i in range(200)], [f"z{i}%%" for i in range(200)]
    texts = [" ".join(random.choices(good if i % 4 else bad, k=200)) for i in range(200)] + [None, "few words"]
    trusted = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    rows = {r["doc_id"]: r for r in quality.score_quality(docs_of(spark, texts), trusted).collect()}
    assert all(rows[i]["kept"] == bool(i % 4) for i in range(200))
    assert rows[200]["base_failed"] and not rows[201]["kept"] and rows[200]["n_words"] == 0
    assert quality.good_documents(docs_of(spark, texts), trusted).count() == 150


def test_quality_counts_every_trusted_document(spark, monkeypatch):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('w', id % 7, ' x') AS text")
    assert not quality.log_ratios(docs, docs.select("doc_id")).any()
    for most in (bloom.MOST_SHARED, 0):  # ids sent to every worker, and joined by a shuffle
        monkeypatch.setattr(bloom, "MOST_SHARED", most)
        some = quality.log_ratios(docs, docs.where("doc_id % 7 < 3").select("doc_id"))
        assert ((some > 0.8).sum(), (some < -6).sum()) == (6, 8)  # words, and their pairs with x


def test_toxicity_on_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.where("doc_id % 3 != 0")
    rows = toxicity.score_toxicity(docs, seen).join(
        labels.where("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id").toPandas()
    assert (rows["is_toxic"] & rows["truth"]).sum() >= 0.6 * rows["truth"].sum()
    assert (rows["is_toxic"] & ~rows["truth"]).mean() < 0.08
    assert not toxicity.score_toxicity(docs_of(spark, TEXTS), labels.limit(0)).where("is_toxic").count()


def test_secrets_equal_plain_regular_expressions(spark):
    random.seed(6)
    parts = ["password", "API_key", "Token", "=", ":", " ", "'", "abcdef0123456789", "AKIA", "ABCD1234", ",", "\n", "é", "."]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(500)] + [None, "0a" * 50_000]

    def plain(text):
        return sorted((m.start(), k, m.end()) for k, rule in enumerate(secret_scan.BASE_RULES)
                      for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
                      if len(m[rule.group]) >= rule.least)

    names = [r.kind for r in secret_scan.BASE_RULES]
    for row in secret_scan.find_secrets(docs_of(spark, texts), secret_scan.BASE_RULES).collect():
        assert [(s["start"], names.index(s["kind"]), s["end"]) for s in row["spans"]] == plain(texts[row["doc_id"]] or "")


def test_chat_turns_survive_any_control_string(spark):
    random.seed(1)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "~", "[~INST]", "[", "<", "<|end|>", "|>", "<|role ", "ok", "<</SYS>>", "é"]
    turns = [(i % 7, i, random.choice(["user", "assistant", "system", "tool|>", None]),
              "".join(random.choices(parts, k=random.randint(0, 7))) or None) for i in range(300)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for row in chat.format_turns(frame).collect():
        _, _, role, text = turns[row["turn"]]
        assert chat.read_turn(row["formatted"] + "[INST] next [/INST]") == (role or "", text or "", len(row["formatted"]))
        loss = chat.unescaped(row["formatted"][row["loss_from"]:row["loss_to"]])
        assert loss == (text or "" if role == "assistant" else "")
    digests = chat.conversation_digests(chat.format_turns(frame))
    assert digests.count() == 7 and digests.groupBy().sum("n_turns").first()[0] == 300


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", None, "d"][i % 4 if i % 3 else 0]) for i in range(900)] + [(900, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(docs, block_words=32, shard_blocks=64).toPandas()
    assert len(got) == 901 and (got["taken"] <= 2 * got["size"]).all()
    named = got.assign(source=[rows[i][2] or "" for i in got["doc_id"]]).groupby("source")
    assert (abs(named["taken"].sum() - named["target"].first()) <= 64).all()
    again = mixing.words_taken(docs, block_words=32, shard_blocks=64).toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    mixed = mixing.mixed_documents(docs, block_words=32, shard_blocks=64)
    assert sum(len(r["text"].split()) for r in mixed.collect()) == got["taken"].sum()
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_mix_takes_repeated_rows_apart(spark):
    """Rows that share an id, some of them with equal texts, are documents of their own."""
    rows = [(i // 3, f"w{i % 3 // 2} " * (20 + i // 3), "ab"[i % 2]) for i in range(240)] + [(None, "w " * 30, "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(docs, block_words=16, shard_blocks=32).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    for target, part in got.groupby("target"):
        assert abs(part["taken"].sum() - target) <= 32
    mixed = mixing.mixed_documents(docs, block_words=16, shard_blocks=32).collect()
    assert sum(len(r["text"].split()) for r in mixed) == got["taken"].sum()


def test_mix_sends_no_slots_to_every_worker(spark):
    docs = spark.createDataFrame([(1, "w " * 5000, "a")], "doc_id long, text string, source string")
    _, pieces = mixing.mix_sources(docs, block_words=1, shard_blocks=8)
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan.split("MapInPandas")[0]


def test_shards_deal_out_every_block():
    quota = np.array([0, 7, 40_000, 3_000_000_000_000])
    dealt = [mixing.shard_counts(quota, 37, i, 5) for i in range(37)]
    assert (sum(own for own, _ in dealt) == quota).all()
    assert all((before == sum((own for own, _ in dealt[:i]), 0 * quota)).all() for i, (_, before) in enumerate(dealt))


def test_permutation_reaches_every_number_once():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 3)) == list(range(n))


def test_targets_share_what_capped_sources_leave():
    got = mixing.targets({"a": 100, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1})
    assert got == pytest.approx({"a": 200, "b": 2950 * 2 / 3, "c": 2950 / 3})
