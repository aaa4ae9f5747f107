"""Redacts PII, along with co-occurring terms that could be used to re-identify it.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities. An entity
mentioned in a fraction p of the documents has information content -log p. The amount a term
discloses is its pointwise mutual information with the entity, computed from corpus-wide counts
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
A term that discloses too much is generalized to its stem, or removed if the stem does too.

Only DataFrame operations are used. A term co-occurs with every entity in its document, regardless
of distance. Terms too frequent to disclose an entity are never paired with it, and entities
mentioned in exactly the same texts are deduplicated before pairing. The remaining pairs grow with
the product of a text's entities and its rare terms, and are distributed across blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.columns import let, find_matches, total, text_or_empty
from vinledger.llm.spans import (
    SpanPattern,
    find_spans,
    placeholder,
    replace_spans,
    sort_spans,
    span,
)
from vinledger.llm.workspace import workspace
from vinledger.runtime import Materialize, materialize

GENERALIZED, REMOVED = "generalized", "removed"

_TERM = SpanPattern("term", r"[\p{L}\p{M}\p{N}]+")
_BLOCK_ENTITIES = 64


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = total(F.transform(find_matches(F.reverse(digits), "."), luhn_weight))
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    SpanPattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, clue=r"\.[0-9]"
    ),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class SanitizationPolicy:
    """The entities to protect, and how much a term may disclose about them.

    A term co-occurs with an entity if a document contains both. It must disclose less than
    `max_disclosure` of the entity's information content, unless they co-occur in fewer than
    `min_texts` distinct texts, which is treated as chance. Its stem has `stem_chars` characters.
    """

    entities: Sequence[SpanPattern] = PII_PATTERNS
    max_disclosure: float = 0.9
    min_texts: int = 3
    stem_chars: int = 3

    def stem(self, term: Column) -> Column:
        """Generalize a term to a masked prefix, such as `750*` for a postal code."""
        return F.concat(F.substring(term, 1, self.stem_chars), F.lit("*"))


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each row's `doc_id`, its sensitive `spans`, and its redacted `text`.

    The spans list the entities, then the `GENERALIZED` and `REMOVED` terms, each kind in text
    order. A term that discloses an entity in its text is replaced throughout that text; a text with
    no entities is unchanged. Counting is case-insensitive. A null text becomes an empty string. Ids
    are ignored, and duplicate rows are all counted and all get the same result.
    """
    text = F.col("text")
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {"text_key": F.xxhash64(text), "mentions": find_spans(text, policy.entities)}
    )
    with workspace(docs.sparkSession) as store:
        terms = materialize(_find_disclosing_terms(texts, policy, store))

    def get_replacement(match: Column) -> Column:
        stem = F.when(match["kind"] == GENERALIZED, policy.stem(match["value"]))
        return stem.otherwise(placeholder(match))

    spans = F.concat("mentions", F.coalesce("terms", F.array()))
    annotated = texts.join(terms, "text_key", "left").withColumn("spans", spans)
    sanitized = replace_spans(text, F.col("spans"), get_replacement)
    return annotated.select("doc_id", "spans", sanitized.alias("text"))


def _find_disclosing_terms(
    texts: DataFrame, policy: SanitizationPolicy, store: Materialize
) -> DataFrame:
    """Return the spans of the `terms` to redact, for each distinct text that has any."""
    pii_texts = store(
        texts.filter(F.size("mentions") > 0)
        .groupBy("text_key")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("text", "mentions")),
        )
    )
    mentions = pii_texts.select("text_key", "copies", F.inline("mentions")).withColumn(
        "entity", F.xxhash64("kind", F.lower("value"))
    )
    n_docs = texts.count()
    inverse_doc_freq = n_docs / F.col("entity_docs")
    # A form in more documents than this is below the threshold even if all the entity's contain it.
    max_form_docs = F.ceil(
        F.col("entity_docs") * inverse_doc_freq ** (1 - policy.max_disclosure)
    )
    entities = store(
        _distinct_entities(mentions, policy, store).withColumn("limit", max_form_docs)
    )
    terms = store(
        _terms_outside_mentions(pii_texts.join(entities, "text_key", "left_semi"))
    )
    forms = store(
        _find_rare_forms(
            terms, entities, store(_form_counts(texts, policy)), policy, store
        )
    )
    pairs = _pair_entities_with_forms(forms, entities)

    information = F.log(inverse_doc_freq)
    mutual_information = information + F.log(F.col("joint_docs") / F.col("form_docs"))
    disclosing_pairs = store(
        pairs.groupBy("entity", "entity_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("joint_docs"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .filter(F.try_divide(mutual_information, information) >= policy.max_disclosure)
        .select("entity", "form")
    )
    is_term = F.col("form") == F.col("term")
    disclosure_flags = (
        pairs.join(disclosing_pairs, ["entity", "form"])
        .withColumn("term", F.explode("terms"))
        .groupBy("text_key", "term")
        .agg(F.bool_or(is_term).alias("tells"), F.bool_or(~is_term).alias("stem_tells"))
        .filter("tells")
    )
    kind = F.when(F.col("stem_tells"), REMOVED).otherwise(GENERALIZED)
    term_span = span(F.col("start"), F.col("end"), kind, F.col("value"))
    flagged_terms = terms.join(disclosure_flags, ["text_key", "term"])
    sorted_spans = sort_spans(F.collect_list(term_span), _term_sort_keys)
    return flagged_terms.groupBy("text_key").agg(sorted_spans.alias("terms"))


def _term_sort_keys(term: Column) -> list[Column]:
    return [(term["kind"] == REMOVED).cast("int"), term["start"]]


def _distinct_entities(
    mentions: DataFrame, policy: SanitizationPolicy, store: Materialize
) -> DataFrame:
    """Return each text's entities that meet `min_texts`, with their document count `entity_docs`.

    Entities mentioned in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. Their set of texts is identified by a 128-bit fingerprint.
    """
    text_entities = store(mentions.select("text_key", "copies", "entity").distinct())
    hash_cols = ["texts_high", "texts_low"]
    counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"),
        F.count("*").alias("texts"),
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "text_key")).alias(name)
            for name in hash_cols
        ),
    )
    recurring = counts.filter(F.col("texts") >= policy.min_texts)
    representatives = recurring.groupBy("entity_docs", *hash_cols).agg(
        F.min("entity").alias("entity")
    )
    return text_entities.join(store(representatives.drop(*hash_cols)), "entity")


def _terms_outside_mentions(pii_texts: DataFrame) -> DataFrame:
    def mask_with_spaces(mention: Column) -> Column:
        return F.repeat(F.lit(" "), mention["end"] - mention["start"])

    masked_text = replace_spans(F.col("text"), F.col("mentions"), mask_with_spaces)
    term_spans = let(masked_text, lambda text: find_spans(text, [_TERM]))
    terms = pii_texts.select("text_key", "copies", F.inline(term_spans))
    return terms.drop("kind").withColumn("term", F.lower("value"))


def _find_rare_forms(
    terms: DataFrame,
    entities: DataFrame,
    counts: DataFrame,
    policy: SanitizationPolicy,
    store: Materialize,
) -> DataFrame:
    """Return each text's forms within the `limit` of any of its entities, with their source `terms`.

    A form is a term or its stem. `blocks` is the number of blocks the text's entities span.
    """
    layouts = entities.groupBy("text_key").agg(
        F.max("limit").alias("limit"),
        F.ceil(F.count("*") / _BLOCK_ENTITIES).alias("blocks"),
    )
    form = F.explode(F.array("term", policy.stem(F.col("term"))))
    # Materialize both join sides so AQE can split the skewed partition of a very common form.
    terms_with_limit = store(
        terms.select("text_key", "term").distinct().join(layouts, "text_key")
    )
    forms_with_counts = terms_with_limit.withColumn("form", form).join(counts, "form")
    return (
        forms_with_counts.filter(F.col("form_docs") <= F.col("limit"))
        .groupBy("text_key", "blocks", "form", "form_docs")
        .agg(F.collect_list("term").alias("terms"))
    )


def _pair_entities_with_forms(forms: DataFrame, entities: DataFrame) -> DataFrame:
    """Pair each entity with its text's forms within its `limit`, using a join salted by block."""
    salted_entities = entities.join(
        forms.select("text_key", "blocks").distinct(), "text_key"
    )
    salted_entities = salted_entities.withColumn("block", F.pmod("entity", "blocks"))
    replicated_forms = forms.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pairs = replicated_forms.join(salted_entities, ["text_key", "blocks", "block"])
    return pairs.filter(F.col("form_docs") <= F.col("limit"))


def _form_counts(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Compute the corpus-wide document frequency of each term and each stem."""
    terms = F.array_distinct(find_matches(F.lower("text"), _TERM.regex))
    forms = let(
        terms,
        lambda doc_terms: F.array_union(doc_terms, F.transform(doc_terms, policy.stem)),
    )
    counts = texts.select(F.explode(forms).alias("form")).groupBy("form").count()
    return counts.filter(F.col("count") >= policy.min_texts).toDF("form", "form_docs")
