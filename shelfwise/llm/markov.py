"""Classify tokens as random strings or ordinary identifiers with two character Markov models."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED, uniform_draw
from shelfwise.llm.columns import let, array_literal, index_range, text_or_empty
from shelfwise.sources.tables import create_literal_df

ALPHABET = string.ascii_letters + string.digits + "+/_-"
MAX_SAMPLES = 20_000

# State 0 represents both the start of a string and any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1
_SMOOTHING_WEIGHT = 0.05
_SAMPLES_PER_DOCUMENT = 40

# Alphabets commonly used to encode keys and tokens.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "_-",
)

# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account action active adapter address application array attribute author
    background balance batch binary block body browser buffer build button cache callback category
    change channel check class click client close cloud column command common compile component
    config connection constant container content context control convert copy count create current
    customer data database debug default delete deploy description detail device dialog directory
    display document download dynamic edit element email empty enable engine entry error event
    example exception execute export factory feature field file filter find folder format frame
    function get global graph group handler header height helper history image import index input
    instance interface item job join json key language layout length level library limit link list
    load local logger login manager mapping maximum memory message method model module name network
    node number object offset option order output package page parameter parse path payment plugin
    policy print private process product profile project property provider public query queue read
    record reference register remove render report request resource response result return schema
    search security select server service session set settings size socket source start state
    status storage stream string style submit support switch system table target task template test
    text thread timeout title type update upload user utility valid value vector version view
    widget width window worker wrapper write year zone
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both models on ``token`` and ``is_random``, ignoring rows where either is null.

        Only transition counts are collected to the driver, at most two rows per pair of states.
        """
        transitions = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
        )
        counts = {label: [0] * _N_STATES**2 for label in (True, False)}
        for label, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[label][transition] = count
        probabilities = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 4)
                for p_random, p_ordinary in probabilities
            )
        )

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio per character in nats; above 0 suggests randomness."""
        ratios = array_literal(self.log_ratios, "double")
        total = F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )
        return total / F.greatest(F.length(token), F.lit(1))


def build_training_samples(
    docs: DataFrame, max_samples: int = MAX_SAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic training data for an unlabeled corpus, up to ``max_samples`` per label.

    Random strings are drawn from common key alphabets. Ordinary identifiers are built in common
    naming styles from the plain words in a sample of the documents and a source code vocabulary.
    """
    random_strings = _generate_random_strings(docs.sparkSession, max_samples, seed)
    identifiers = _generate_identifiers(docs, max_samples, seed)
    return random_strings.withColumn("is_random", F.lit(True)).union(
        identifiers.withColumn("is_random", F.lit(False))
    )


def _generate_random_strings(spark: SparkSession, count: int, seed: int) -> DataFrame:
    row_id = F.col("id").cast("int")
    alphabet = F.lit(list(_KEY_ALPHABETS))[row_id % len(_KEY_ALPHABETS)]

    def sample_character(position: Column) -> Column:
        draw = uniform_draw(seed, "key character", row_id, position)
        return F.substring(
            alphabet, (draw * F.length(alphabet)).cast("int") + 1, F.lit(1)
        )

    token = F.array_join(
        F.transform(index_range(16 + row_id % 25), sample_character), ""
    )
    return spark.range(count).select(token.alias("token"))


def _generate_identifiers(docs: DataFrame, count: int, seed: int) -> DataFrame:
    sample_fraction = count / _SAMPLES_PER_DOCUMENT / max(1, docs.count())
    sampled = docs.filter(
        uniform_draw(seed, "ordinary words", "doc_id", "text") < sample_fraction
    )
    word_pattern = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{1,14}(?![A-Za-z0-9+/_=-])"
    corpus_words = sampled.select(
        F.array_distinct(
            F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 0)
        ).alias("words")
    )
    code_words = create_literal_df(
        docs.sparkSession, [(_CODE_WORDS.split(),)], "words array<string>"
    )

    def sample_identifiers(words_df: DataFrame, limit: int) -> DataFrame:
        words = F.col("words")
        trigrams = F.transform(
            index_range(F.size(words) - 2),
            lambda i: F.lower(F.concat_ws(" ", words[i], words[i + 1], words[i + 2])),
        )
        phrases = words_df.select(F.explode(trigrams).alias("phrase"))
        variants = _naming_style_variants(F.col("phrase"))
        phrases = phrases.orderBy(uniform_draw(seed, "identifier", "phrase"))
        return phrases.limit(limit // len(variants)).select(
            F.explode(F.array(variants)).alias("token")
        )

    return sample_identifiers(corpus_words, count - count // 10).union(
        sample_identifiers(code_words, count // 10)
    )


def _naming_style_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    numeric_suffix = F.pmod(F.xxhash64(phrase), F.lit(100_000)).cast("string")
    return [
        join_words(phrase, ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.initcap(phrase), ""),
        F.concat(F.lit("get"), join_words(F.initcap(phrase), "")),
        join_words(phrase, "/"),
        join_words(phrase, "_"),
        join_words(F.concat_ws(" ", phrase, numeric_suffix), "-"),
    ]


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single integer."""
    characters = F.array_remove(F.split(token, ""), "")

    def to_transitions(states: Column) -> Column:
        def encode_transition(state: Column, index: Column) -> Column:
            return F.coalesce(F.get(states, index - 1), F.lit(0)) * _N_STATES + state

        return F.transform(states, encode_transition)

    return let(
        F.transform(characters, lambda char: F.instr(F.lit(ALPHABET), char)),
        to_transitions,
    )


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Return the flattened transition matrix, with uniform smoothing for unseen transitions."""
    probabilities = []
    for row_start in range(0, len(counts), _N_STATES):
        row = counts[row_start : row_start + _N_STATES]
        pseudocount = (1 + _SMOOTHING_WEIGHT * sum(row)) / _N_STATES
        total = sum(row) + pseudocount * _N_STATES
        probabilities += [(count + pseudocount) / total for count in row]
    return probabilities
