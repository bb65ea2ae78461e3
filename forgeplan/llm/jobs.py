"""Corpus jobs over a folder of Parquet tables: one function for each named result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.llm.alignment import align_documents
from forgeplan.llm.exact_dedup import find_copies
from forgeplan.llm.labels import id_fold
from forgeplan.llm.mixing import mix_rows
from forgeplan.llm.merkle import fields_digest, fold_proof, prove_rows
from forgeplan.llm.near_dedup import find_near_copies
from forgeplan.llm.packing import pack_documents
from forgeplan.llm.piece_dropout import encode_pieces
from forgeplan.llm.quality import fit_quality, score_quality
from forgeplan.llm.sharding import shard_rows
from forgeplan.llm.tables import read_table, word_count
from forgeplan.llm.token_files import read_tokens, write_tokens
from forgeplan.llm.toxicity import fit_toxicity, score_toxicity
from forgeplan.llm.vector_search import top_products
from forgeplan.llm.warc import read_warc, write_warc
from forgeplan.session import fresh_dir


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together.

    ``size`` is the text's UTF-8 bytes plus one; a NULL text has none and counts as equal to
    an empty one.
    """
    docs = read_table(spark, root, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    columns = {"doc_id": docs["doc_id"], "text_crc32": F.crc32(text.cast("binary"))}
    placed = shard_rows(docs, columns, text, (F.octet_length(text) + 1).cast("bigint"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedupe_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    found = find_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list the records that the archives hold."""
    folder = fresh_dir(spark, "warc")
    write_warc(read_table(spark, root, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes.

    Each source is a member of its own; sources weigh 5, 2 and 1 in turn and together give
    as many words as the corpus has.
    """
    docs = read_table(spark, root, "documents")
    found = mix_rows(docs, word_count(docs["text"]), F.array(docs["source"]))
    return found.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of near copies it belongs to by sets of 4-word shingles."""
    found = find_near_copies(read_table(spark, root, "documents"), width=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def _held_out_scores(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id",
        (id_fold(F.col("doc_id"), folds) == fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _known_labels(spark: SparkSession, root: str, label: str, folds: int, fold: int) -> DataFrame:
    labels = read_table(spark, root, "labels")
    return labels.where(id_fold(labels["doc_id"], folds) != fold).select("doc_id", F.col(label).alias("label"))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of the learning."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, _known_labels(spark, root, "toxic", 5, 0))
    return _held_out_scores(score_toxicity(docs, model), 5, 0)


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out of the learning."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, _known_labels(spark, root, "quality", 3, 1))
    return _held_out_scores(score_quality(docs, model), 3, 1)


def write_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe what these hold.

    ``tokenizers`` is the folder of the vocabulary, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = fresh_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, root, "documents"), folder, vocabulary)
    return read_tokens(spark, folder)


def pack_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every stretch of every document lies in training sequences of 2048 ids."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, root, "documents"), vocabulary, width=2048, end_id=1)
    pieces = packed.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    return pieces.select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        F.crc32(F.expr("substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))")).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def align_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_documents(
        read_table(spark, root, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """A digest tree over all documents, and for each one whether its proof leads to the root.

    For a fifth of the documents the proof is tried on a text in lower case, as a changed
    document would have it; where that changes the text, the proof must fail.
    """
    docs = read_table(spark, root, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tried = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    altered = F.when(tried, fields_digest(*[docs[n] for n in names[:-1]], changed))
    proofs = prove_rows(docs, docs["source"], docs["doc_id"], fields_digest(*[docs[n] for n in names]), {"doc_id": docs["doc_id"], "altered": altered})
    folded = fold_proof(F.coalesce("altered", "leaf"), F.col("places"), F.col("siblings"))
    proofs = proofs.withColumn("folded_root", folded)
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def encode_document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of every document under merge-dropout; each text is decoded and compared."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, root, "documents"), model)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches by integer inner product for every 50th embedding.

    Components count as whole multiples of 1/256, rounded down. Vectors that are NULL or hold
    a component that is NULL, infinite or not a number take no part.
    """
    table = read_table(spark, root, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return top_products(table, F.when(finite, whole), table["vec_id"] % 50 == 0, k=5)
