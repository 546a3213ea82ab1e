"""Detect and mask credentials using only Spark built-in functions.

A broad regex extracts candidates. A random forest trained on labelled findings then filters out
false positives such as checksums, identifiers and placeholders. Document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.runtime import bounded_sample
from salesmart.llm.trees import fit_random_forest
from salesmart.session import materialize

MASK = "[SECRET]"
_CONTEXT_CHARACTERS = 40

# Match through the END line or, for a truncated key, the last base64 line. Newlines may be escaped.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|(?!-----(?:BEGIN|END) )-)*+-----END {_KEY_LABEL}"
    r"|(?:(?:\s|\\++[rn])*+(?:[A-Za-z0-9+/=]|\\/){16,}+)*+)"
)

# Documented formats of common credentials.
_SECRET_FORMATS = {
    "aws_access_key": r"A[KS]IA[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{36,}+",
    "google_api_key": r"AIza[\w-]{35}",
    "json_web_token": r"eyJ[\w-]{8,4096}+\.eyJ[\w-]++\.[\w-]++",
    "private_key": _PRIVATE_KEY,
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "stripe_key": r"[rs]k_live_[A-Za-z0-9]{16,}+",
}
_KNOWN_FORMAT = "|".join(_SECRET_FORMATS.values())

# Keywords that indicate a credential, a harmless identifier or a sample value, respectively.
_SECRET_WORDS = "password|passwd|pwd|secret|token|key|credential|bearer"
_HARMLESS_WORDS = (
    r"commit|sha\d*|md5|checksum|hash|digest|etag|revision|id|uuid|base64|integrity"
)
_SAMPLE_WORDS = "example|sample|dummy|fixture|placeholder|changeme|your_|xxxx"
# Plain words with whitespace. These could be a passphrase, but not a key or token.
_PHRASE = r"\A(?=\S*+\s)\W*+(?:(?:\p{Lu}?\p{Ll}++|\p{Lu}++|\d++)(?:[\W_]++|\z))++\z"

# Words that are common in identifiers and placeholders, plus common English suffixes.
_DICTIONARY = (
    "access account admin api app auth build cache change class client code config content data "
    "default dummy env error event example false file form get handler here host http image index "
    "input item key list local login main manager message model name none null number object page "
    "pass path port private public read request response root sample secret server service session "
    "set string system test text the this time token true type update user value version view word "
    "write your able ing ment tion"
).split()

_VALUE = r"""[^\s"'`,;<>()\[\]{}]"""
_TOKEN = r"[\w+/-]"
_WORD_START = r"(?<![A-Za-z0-9])"
_SECRET_KEYWORD = rf"(?i:{_SECRET_WORDS})"
_SEPARATOR = r"""["']?\h*+[=:]\h*+"""
_VALUE_START = rf"""(?:["'`]|{_VALUE}{{6}})"""
# The scheme separator and username that precede the password in a connection URL.
_URL_USER = r"://[\w.%+-]*+:"
_URL_CREDENTIALS = rf"""{_URL_USER}[^\s"'`/@<>]{{4,}}+(?=@)"""
_RANDOM_LOOKING = (
    rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_TOKEN}*?\d)(?={_TOKEN}*?[A-Za-z]){_TOKEN}++"
)
# A token followed by an assigned value is a config key, so it is not a candidate itself.
_NO_ASSIGNMENT_AHEAD = rf"(?!(?:(?<={_SECRET_KEYWORD}){_SEPARATOR}|(?<={_SECRET_KEYWORD}[=:])\h*+){_VALUE_START})"
# A quoted value, such as a connection string, must not consume a credential nested inside it.
_NO_NESTED_SECRET = (
    rf"(?!{_WORD_START}(?:{_KNOWN_FORMAT})|{_URL_CREDENTIALS}"
    rf"|{_SECRET_KEYWORD}(?:{_SEPARATOR}{_VALUE_START}|\h++{_RANDOM_LOOKING}))"
)
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:{_NO_NESTED_SECRET}(?:{escapes}[^{quote}\r\n])){{6,}}+(?={quote})"
    for quote in "\"'`"
    for escapes in (rf"\\.|{quote}{quote}|", "")
)
_ASSIGNMENT = rf"""{_SECRET_KEYWORD}{_SEPARATOR}(?:{_QUOTED_VALUE}|["'`]?(?:{_KNOWN_FORMAT}|{_VALUE}{{6,}}+{_NO_ASSIGNMENT_AHEAD}))"""
_CANDIDATE = (
    rf"{_PRIVATE_KEY}|{_URL_CREDENTIALS}|{_ASSIGNMENT}"
    rf"|{_WORD_START}(?:{_KNOWN_FORMAT}|{_RANDOM_LOOKING}(?!=[\w\"']){_NO_ASSIGNMENT_AHEAD})"
)
# The part of a match before the value. Stripped separately because lookbehinds must be bounded.
_VALUE_PREFIX = rf"""\A(?:{_SECRET_KEYWORD}{_SEPARATOR}["'`]?|{_URL_USER})"""


@dataclass(frozen=True)
class SecretModel:
    """A SQL `probability` expression over `finding` features; scores >= `threshold` are secrets."""

    probability: str
    threshold: float = 0.5


def train_secret_model(
    findings: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 24,
    max_depth: int = 7,
) -> SecretModel:
    """Fit a random forest on up to `max_examples` rows of (path, before, value, after, is_secret).

    Rows without a value or label are ignored. With no training examples, the model detects nothing.
    """
    labelled = findings.select("path", "before", "value", "after", "is_secret")
    sample = bounded_sample(
        labelled.where("value != '' AND is_secret IS NOT NULL"), max_examples
    )
    features = _build_features(F.struct("before", "value", "after"), F.col("path"))
    examples = sample.select(
        features.alias("finding"), F.col("is_secret").alias("label")
    )
    feature_names = [
        f"finding.{name}" for name in examples.schema["finding"].dataType.names
    ]
    return SecretModel(
        fit_random_forest(
            materialize(examples, "findings"), feature_names, num_trees, max_depth
        )
    )


def find_secrets(
    documents: DataFrame, model: SecretModel, path_column: str = "source"
) -> DataFrame:
    """Return (doc_id, start, length, kind, probability, fingerprint) for each secret in `text`.

    `start` is a zero-based character offset. `fingerprint` is the SHA-256 of the secret; the secret
    itself is never returned. `path_column` holds the document's source path, which may be null.
    Null or empty text yields no findings, and findings from duplicate rows are deduplicated.
    """
    texts = documents.select("doc_id", "text", F.col(path_column).alias("path"))
    scored = texts.where(F.col("text").rlike(_CANDIDATE)).select(
        "doc_id",
        F.xxhash64("text", "path").alias("version"),
        _split_and_score(F.col("text"), F.col("path"), model).alias("parts"),
    )
    value = F.col("part.value")
    kind_exprs = [
        F.when(value.rlike(f"^{pattern}"), kind)
        for kind, pattern in _SECRET_FORMATS.items()
    ]
    spans = scored.select(
        "*", F.posexplode_outer("parts").alias("number", "part")
    ).select(
        "doc_id",
        "version",
        "number",
        F.length("part.gap").alias("gap"),
        F.length(value).cast("long").alias("length"),
        F.coalesce(*kind_exprs, F.lit("generic")).alias("kind"),
        "part.probability",
        F.sha2(value, 256).alias("fingerprint"),
    )
    cumulative_window = Window.partitionBy("doc_id", "version").orderBy("number")
    start = F.sum(F.col("gap") + F.col("length")).over(cumulative_window) - F.col(
        "length"
    )
    return (
        spans.distinct()
        .select(
            "doc_id",
            start.alias("start"),
            "length",
            "kind",
            "probability",
            "fingerprint",
        )
        .where(F.col("probability") >= model.threshold)
    )


def masked(text: Column, path: Column, model: SecretModel) -> Column:
    """Replace each secret in `text` with `MASK`, preserving nulls and all other text."""

    def mask_part(part: Column) -> Column:
        value = F.when(part["probability"] >= model.threshold, MASK).otherwise(
            part["value"]
        )
        return F.concat_ws("", part["gap"], value)

    masked_parts = F.transform(_split_and_score(text, path, model), mask_part)
    return F.when(text.rlike(_CANDIDATE), F.array_join(masked_parts, "")).otherwise(
        text
    )


def _split_and_score(text: Column, path: Column, model: SecretModel) -> Column:
    """Split all of `text` into an array of (gap, value, probability); the last has only a gap."""

    def score_candidates(segments: Column) -> Column:
        def extract_features(value: Column, index: Column) -> Column:
            before = segments["gaps"][index].alias("before")
            after = segments["gaps"][index + 1].alias("after")
            return _build_features(F.struct(before, value.alias("value"), after), path)

        predict = F.expr(f"finding -> {model.probability}")
        scores = F.call_function(
            "transform", F.transform(segments["values"], extract_features), predict
        )
        parts = F.arrays_zip(segments["gaps"], segments["values"], scores)
        return parts.cast(
            "array<struct<gap: string, value: string, probability: double>>"
        )

    def split_on_matches(matches: Column) -> Column:
        def append_match_prefix(gap: Column, match: Column) -> Column:
            return F.concat_ws("", gap, F.regexp_extract(match, _VALUE_PREFIX, 0))

        gaps = F.zip_with(F.split(text, _CANDIDATE), matches, append_match_prefix)
        values = F.transform(
            matches, lambda match: F.regexp_replace(match, _VALUE_PREFIX, "")
        )
        return F.struct(gaps.alias("gaps"), values.alias("values"))

    matches = F.regexp_extract_all(text, F.lit(_CANDIDATE), 0)
    # Bind the split to a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(
        F.transform(F.array(matches), split_on_matches), score_candidates
    )[0]


def _build_features(finding: Column, path: Column) -> Column:
    value = finding["value"]
    length = F.length(finding["value"])
    # Collapse padding and URL usernames so they cannot push the prefix out of the context window.
    normalized = F.regexp_replace(finding["before"], r"\h{2,}+", " ")
    normalized = F.regexp_replace(normalized, rf"{_URL_USER}\z", "://:")
    before = F.lower(F.right(normalized, F.lit(_CONTEXT_CHARACTERS)))
    after = F.lower(F.left(finding["after"], F.lit(_CONTEXT_CHARACTERS)))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def has_match(text: Column, pattern: str) -> Column:
        return F.when(text.rlike(pattern), 1).otherwise(0)

    num_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    features = {
        "length": length,
        "transitions": (num_runs - 1) / length,
        "digits": match_ratio("[0-9]"),
        "phrase": has_match(value, _PHRASE)
        * (1 - has_match(before, r"(?:passw(?:or)?d|pwd|secret)\W*$")),
        "dictionary": match_ratio(
            f"(?i){'|'.join(sorted(_DICTIONARY, key=len, reverse=True))}"
        ),
        "known_format": has_match(value, f"^(?:{_KNOWN_FORMAT})"),
        "sample_value": has_match(F.lower(value), _SAMPLE_WORDS),
        "sample_path": has_match(
            F.lower(path), rf"\b(?:tests?|docs?)\b|{_SAMPLE_WORDS}"
        ),
        "settings_path": has_match(
            F.lower(path), r"config|\.(?:env|ya?ml|ini|properties)\b"
        ),
        "secret_word_before": has_match(
            before, rf"(?:{_SECRET_WORDS})\W*$|{_URL_USER}$"
        ),
        "harmless_word_before": has_match(before, rf"\b(?:{_HARMLESS_WORDS})\W*$"),
        "sample_word_after": has_match(after, rf"^\W*(?:{_SAMPLE_WORDS})"),
    }
    return F.struct(*[feature.alias(name) for name, feature in features.items()])
