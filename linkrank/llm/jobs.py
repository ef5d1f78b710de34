"""The operators of this package applied to the tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import chat, decontaminate, embedding_dedup, language_id, licenses, merkle, mixing, pii, simhash_dedup, token_alignment, token_files, toxicity, url_reputation
from linkrank.llm.tokenizers_by_chunk import WORDS, encode_chunks
from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table

#: Weights of the sources in the mix, taken in turn, and the most a source may be repeated.
MIX_WEIGHTS, MIX_MOST = (5, 2, 1), 3.0

#: Verdicts on hosts and paths; the longest fitting rule decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.7


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part kept back from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of near-duplicate documents."""
    found = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: whether each page's url is allowed or blocked, and why."""
    return url_reputation.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies``: how much of each document the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.with_copies(docs, MIX_WEIGHTS, MIX_MOST).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
        F.col("mix_copies").alias("copies"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, similarity``: benchmark items that documents contain."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: groups of near-duplicate embeddings of equal label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: the language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(5, 0))
    network = language_id.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: license wording in every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", licenses.license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, counts of confirmed emails, addresses, cards and phones, their digest, and all ``spans`` found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs, pii.train(docs))
    counts = [F.size(F.filter("confirmed", lambda s: s["kind"] == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(pii.KINDS)]
    digest = F.sha2(pii.spans_text(F.col("confirmed")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.spans_text(F.col("personal")).alias("spans"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """``conv_id, turn, role, rendered, segment``: every conversation turn with its recovered speaker, in canonical form."""
    return chat.rendered_turns(read_table(spark, folder, "conversations"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: a manifest of all documents and a check by it.

    The check reads a copy in which every third text, by a checksum of its id, was lower-cased: it
    must reject those that this changes and accept all others."""
    docs = read_table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spoilt = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    hashed = lambda text: merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    found = merkle.proofs(docs, hashed(F.col("text")), F.col("lang"), F.col("doc_id"), doc_id=F.col("doc_id"), copy=hashed(spoilt))
    proof = F.sha2(merkle.proof_text(F.col("steps")), 256).alias("proof_sha256")
    checked = found.select("doc_id", "leaf", "subroot", "root", proof, merkle.folded(F.col("copy"), F.col("steps")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, folder: str, out_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: all documents written as token files to ``out_dir`` and read back.

    Every document ends with the id 2."""
    out_dir = out_dir or scratch_dir(spark, "token-files")
    encode = partial(encode_chunks, path=tokenizer_path("word_bpe_49k.json", tokenizer_dir), pattern=WORDS, lower=True)
    token_files.write_texts(read_table(spark, folder, "documents"), encode, out_dir, end=2)
    found = token_files.read(spark, out_dir)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_groups(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: two tokenizers aligned on every document.

    Tokens take at least one byte each, so every group ends with exactly one link."""
    paths = [tokenizer_path(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.align(read_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = token_alignment.with_support(found.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
