"""Detect credentials in text and distinguish live secrets from examples by ownership counts.

Each candidate is hashed, then its distinct repositories and owners are counted across the corpus.
A value shared by many owners and repositories is treated as a documentation example; a
random-looking value confined to its owner is probably live. The scan never stores or shuffles raw
values, and uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    decode,
    encode,
    explode,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cratebook.llm.tasks import materialize_to_storage, sanitize_text
from cratebook.scaling.groups import top_n_per_group
from cratebook.scaling.joins import salted_join


class Rule(NamedTuple):
    """A detection rule that extracts capture `group` of `pattern` and validates it with `accepts`.

    The group must end where the match ends. Base rule matches are always reported; other matches
    are reported only if classified as live.
    """

    kind: str
    is_base: bool
    pattern: str
    group: int = 0
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def _looks_random(value: Column) -> Column:
    """Check whether a token is mixed-case and often switches between cases and digits."""
    run_count = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+"))
    return (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (run_count >= 0.45 * length(value))
    )


# Documented API token prefixes for GitHub, GitLab, Slack, Stripe, Google, npm and PyPI.
_VENDOR_PREFIX_PATTERN = (
    "^(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|pypi-)"
)
# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)

RULES = (
    Rule(
        "assign",
        True,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        accepts=lambda value: length(value) >= 6,
    ),
    Rule("access", True, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", True, "[0-9a-f]{24,}"),
    Rule(
        "private_key",
        False,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,31}-----",
    ),
    Rule("url_password", False, r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Rule(
        "token",
        False,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        accepts=lambda value: value.rlike(_VENDOR_PREFIX_PATTERN)
        | _looks_random(value),
    ),
)


@dataclass(frozen=True)
class SecretScan:
    """The result of a scan: `rows` holds the key of each input row and `findings` the matches.

    Each finding has a `doc_id`, `kind`, `start` and `end` in code points (end exclusive), a
    `value_hash`, the number of `owners` and `repositories` with that value, a `verdict` and an
    `is_reported` flag. The verdict is `example` (widely copied), `placeholder` or `live`. `start`
    is the value's offset; the full match, with any prefix like `token=`, begins at `match_start`.
    """

    rows: DataFrame
    findings: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        *,
        owner: Column | str = "source",
        repository: Column | str = "text",
        example_owners: int = 3,
        example_repositories: int = 5,
    ) -> "SecretScan":
        """Scan each document's full text for the leftmost non-overlapping matches of each rule.

        A value is an example if it reaches both the `example_owners` and `example_repositories`
        thresholds. By default each distinct text counts as a repository, so a mirrored leak is not
        classified as an example. Null counts as one owner or repository, null text is treated as
        empty, and duplicate rows count once. Other columns are ignored. Empty input produces no
        findings.
        """
        text = col("text")
        keyed_df = documents.select(
            _row_key().alias("row_key"),
            xxhash64(owner).alias("owner"),
            xxhash64(repository).alias("repository"),
            sanitize_text("text").alias("text"),
        )
        matches = concat(
            *(
                _extract_matches(text, rule_index, rule)
                for rule_index, rule in enumerate(RULES)
            )
        )
        scanned_df = materialize_to_storage(
            keyed_df.withColumn("matches", matches).drop("text")
        )
        matched_df = scanned_df.where(size("matches") > 0)

        value_hashes_df = matched_df.withColumn(
            "value_hash", explode(array_compact("matches.value_hash"))
        )
        ownership_df = value_hashes_df.groupBy("value_hash").agg(
            count_distinct("owner").alias("owners"),
            count_distinct("repository").alias("repositories"),
        )
        is_example = col("owners") >= example_owners
        is_example &= col("repositories") >= example_repositories
        verdict = when(is_example, "example").when(col("is_placeholder"), "placeholder")
        findings_df = (
            salted_join(
                _find_candidate_spans(matched_df),
                ownership_df,
                "value_hash",
                sample_from=value_hashes_df,
            )
            .withColumn("verdict", verdict.otherwise("live"))
            .withColumn("is_reported", col("is_base") | (col("verdict") == "live"))
        )
        return cls(scanned_df.select("row_key"), findings_df.drop("is_placeholder"))

    def spans(self) -> DataFrame:
        """Return the `doc_id` and reported `spans` of each scanned row.

        Each span has `start`, `end`, `kind`, `is_base` and `match_start`. Spans are sorted by
        start offset, then by rule order in `RULES`.
        """
        return self._with_spans(self.rows).select("row_key.doc_id", "spans")

    def mask(self, documents: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace each reported span in the scanned `documents` with `marker`, merging overlaps.

        The remaining text, null texts and all other columns are unchanged.
        """
        keyed_df = documents.select(
            _row_key().alias("row_key"), struct("*").alias("row")
        )
        text, spans = col("row.text"), col("spans")
        masked_text = when(
            size(spans) > 0, _mask_spans(sanitize_text(text), spans, marker)
        ).otherwise(text)
        row = col("row").withField("text", masked_text)
        return self._with_spans(keyed_df).select(row.alias("row")).select("row.*")

    def _with_spans(self, df: DataFrame) -> DataFrame:
        span = struct(
            "start", "rule", "end", "kind", "is_base", "covered_to", "match_start"
        )
        spans_df = (
            self.findings.where("is_reported")
            .withColumn("covered_to", _max_preceding_end(col("end")))
            .groupBy("row_key")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )
        joined_df = salted_join(
            df, spans_df, "row_key", how="left", sample_from=self.rows
        )
        return joined_df.withColumn("spans", coalesce("spans", array()))


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _extract_matches(text: Column, rule_index: int, rule: Rule) -> Column:
    """Extract a rule's matches in order; `step` is the distance between consecutive match ends."""
    pattern = lit(rule.pattern)

    def compute_lengths(gap: Column, match: Column) -> Column:
        lengths = struct(length(gap).alias("gap"), length(match).alias("match"))
        return when(match.isNotNull(), lengths)

    def build_match_struct(value: Column, lengths: Column) -> Column:
        has_few_distinct_chars = size(array_distinct(split(value, ""))) < 5
        return struct(
            lit(rule_index).alias("rule"),
            (lengths["gap"] + lengths["match"]).alias("step"),
            lengths["match"].alias("match_length"),
            length(value).alias("length"),
            when(rule.accepts(value), sha2(value, 256)).alias("value_hash"),
            (value.rlike(_PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "is_placeholder"
            ),
        )

    segment_lengths = zip_with(
        split(text, rule.pattern), regexp_extract_all(text, pattern, 0), compute_lengths
    )
    values = regexp_extract_all(text, pattern, rule.group)
    matches = zip_with(values, array_compact(segment_lengths), build_match_struct)
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _find_candidate_spans(matched_df: DataFrame) -> DataFrame:
    """Return accepted matches with offsets, excluding non-base matches covered by a base span."""
    deduplicated_df = top_n_per_group(matched_df, ["row_key"], ["owner"], 1)
    exploded_df = deduplicated_df.select(
        "row_key", posexplode("matches").alias("number", "match")
    )
    end = F.sum("step").over(Window.partitionBy("row_key", "rule").orderBy("number"))
    rule_index = col("rule")
    spans_df = (
        exploded_df.select("row_key", "number", "match.*")
        .select(
            "row_key",
            "row_key.doc_id",
            "rule",
            lit([rule.kind for rule in RULES])[rule_index].alias("kind"),
            lit([rule.is_base for rule in RULES])[rule_index].alias("is_base"),
            (end - col("length")).alias("start"),
            end.alias("end"),
            (end - col("match_length")).alias("match_start"),
            "value_hash",
            "is_placeholder",
        )
        .where(col("value_hash").isNotNull())
    )
    max_base_end = _max_preceding_end(when(col("is_base"), col("end")))
    is_new = col("is_base") | (col("end") > max_base_end)
    return spans_df.withColumn("is_new", is_new).where("is_new").drop("is_new")


def _max_preceding_end(end: Column) -> Column:
    window = Window.partitionBy("row_key").orderBy("start", "rule")
    return coalesce(
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _mask_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_masked_text(code_points: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            byte_length = (4 * (end - start)).cast("int")
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            with_bom = concat(
                lit(b"\x00\x00\xfe\xff"), code_points.substr(byte_start, byte_length)
            )
            return decode(with_bom, "UTF-32")

        def build_masked_segment(span: Column) -> Column:
            gap = decode_slice(span["covered_to"], span["start"])
            return when(span["start"] >= span["covered_to"], concat(gap, lit(marker)))

        suffix = decode_slice(array_max(spans["end"]), length(text))
        return concat(array_join(transform(spans, build_masked_segment), ""), suffix)

    # UTF-32 allows constant-time indexing. The single-element array ensures text is encoded once.
    return transform(array(encode(text, "UTF-32")), build_masked_text)[0]
