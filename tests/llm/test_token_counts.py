"""Prefix token counts against the tokenizer library, which encodes every prefix anew."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import token_counts

# Made-up texts: short forms, names of special tokens, composed and decomposed letters, symbols, long repeats.
TEXTS = [
    None, "", "  \n ", "one", "one", "They're we'll I'VE rock'n'roll", "'reabc ''re ''''", "12a3 !!! ... 'quoted'",
    "a<|endoftext|>b !!<|endoftext|>?<|startoftext|>x <|endoftext", "été café İstanbul ẞ ﬁ",
    "été ña", "中文字 \U0001f600\U0001f600 naïve", "각가", "x \xa0y\x1c\x85z",
    "a" * 50, "hahahahahaha internationalization",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_every_prefix_has_the_count_of_the_library(path):
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    draw = random.Random(5)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choice("abethingro'! 1é") for _ in range(50)) for _ in range(300)]
    values, starts = counter.texts(texts)
    for text, start, end in zip(texts, starts, starts[1:]):
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert values[start:end].tolist() == want, text


def test_stored_counts_answer_questions(spark, path):
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, "many words " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "counts long, text string")
    counted = docs.select("text", token_counts.prefix_tokens(F.col("text"), path).alias("counts"))
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    asked = counted.select(
        F.coalesce("text", F.lit("")).alias("text"),
        token_counts.tokens_within(F.col("counts"), F.size("counts")).alias("all"),
        token_counts.tokens_within(F.col("counts"), 7).alias("seven"),
        token_counts.characters_within(F.col("counts"), 4).alias("fitting"),
    ).collect()
    assert len(asked) == len(texts)
    for r in asked:
        assert (r["all"], r["seven"]) == (size(r["text"]), size(r["text"][:7]))
        if len(r["text"]) < 100:
            assert r["fitting"] == max(n for n in range(len(r["text"]) + 1) if size(r["text"][:n]) <= 4)


def test_report_of_a_folder(spark, path, tmp_path):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, "word " * 2048, "word " * 2049])]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(path)
    report = token_counts.token_report(spark, str(tmp_path), os.path.dirname(path))
    assert report.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    for r in report.collect():
        text = rows[r["doc_id"]][1] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(text.encode()), tokens, tokens > 2048)
    none = spark.createDataFrame([], "text string").select(token_counts.prefix_tokens(F.col("text"), path))
    assert none.count() == 0


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        token_counts.PrefixCounter(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
