"""Queries that run each operator on a data directory with production settings and select easily compared columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, crc32, lit, sha2

from playatlas.llm.bpe import load_vocabulary
from playatlas.llm.chat import audit_conversations, format_conversations
from playatlas.llm.corpus import read_corpus
from playatlas.llm.exact_dedup import exact_duplicate_groups
from playatlas.llm.language_id import identify_languages, train_language_identifier
from playatlas.llm.lm_scoring import score_documents, train_language_model
from playatlas.llm.mixing import MixtureConfig, Weights, mix_sources
from playatlas.llm.near_dedup import near_duplicate_groups
from playatlas.llm.passages import remove_repeated_passages
from playatlas.llm.quality import assess_quality
from playatlas.llm.token_shards import write_token_shards
from playatlas.llm.tokenization import round_trip
from playatlas.llm.words import split_words
from playatlas.sources.scratch import output_folder

# Curated sources and non-English languages are upweighted relative to their share of the corpus.
RECIPE = MixtureConfig(
    domain_of_source={
        "src1": "books",
        "src2": "books",
        "src3": "reference",
        "src4": "news",
        "src5": "news",
    },
    other_domain="web",
    domain=Weights({"web": 0.55, "books": 0.2, "news": 0.15, "reference": 0.1}),
    lang=Weights({"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, others=0.02),
    max_epochs=3,
)

HELD_OUT_FOLD = 2


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is held out from training, based on a checksum of its id. Null ids never are."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_duplicate_groups(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a similarity threshold of 0.85 on three-word shingle sets."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir), window=50)
    digest = sha2(concat_ws(" ", split_words("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture, with up to three epochs per source."""
    mixture = mix_sources(read_corpus(spark, data_dir), RECIPE)
    return mixture.select(
        "document.doc_id",
        "epoch",
        "domain",
        "document.lang",
        "document.source",
        "n_tokens",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
    key: int = 0,
) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 tokens, and return the index of sequence locations."""
    documents = read_corpus(spark, data_dir)
    vocabulary = load_vocabulary(tokenizer_file)
    return write_token_shards(
        documents, vocabulary, output_folder(spark, out_dir), key=key
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = round_trip(
        read_corpus(spark, data_dir), load_vocabulary(tokenizer_file), packed=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six sevenths of the corpus."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_held_out(7)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three quarters of the corpus."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_held_out(4)
    predictions = identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and quality result. ``base_failed`` flags too short or repetitive texts."""
    assessed = assess_quality(read_corpus(spark, data_dir))
    base_failed = arrays_overlap(
        "broken_rules", lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        concat_ws(",", "broken_rules").alias("reasons")
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return an audit summary of each, derived from the formatted output."""
    return audit_conversations(format_conversations(conversations))
