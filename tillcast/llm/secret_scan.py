"""Detect secrets with regex rules and two character-level Markov models, using only DataFrame functions.

One model is trained on random strings and one on ordinary identifiers. Every long token in a text is scored by
their log-likelihood ratio, which detects keys that have no known prefix and follow no known keyword.

Edge cases: null text is treated as empty and has no findings. Runtime is linear in text length. Each input row
produces one output row, even if its `doc_id` is duplicated or null. If either class is missing from the training
samples, only the regex rules produce findings.
"""

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    base64,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    get,
    initcap,
    inline_outer,
    length,
    lit,
    log,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillcast.llm.frames import bounded_sample, text_or_empty
from tillcast.operators.evaluation import pinned, with_columns_once


@dataclass(frozen=True)
class Rule:
    """Reports leftmost, non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # The pattern also enforces the minimum length; otherwise nearly every word would match.
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
RANDOM_KIND = "random"

# Characters used in base64 and identifiers. Markov state 0 is the start of a token.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET) + 1

# Words that are common in identifiers but may be missing from a prose corpus.
CODE_WORDS = """
abstract access account adapter add api application args array async attribute auth base batch block buffer build
byte cache callback change check class client column command component config connection content context controller
convert count create current data database debug default delete deploy description directory display docs download
element enable encode engine entry error event exception execute export factory field file filter find format
function get global group handler header helper home http image impl import include index info init input instance
interface item java json key label length lib library link list listener load local lock log main manager map max
memory message method min model module name network new node number object offset open option output package page
parse path policy pool process project property provider proxy public python query queue read record reference
remove render request resource response result return row run schema search security select server service session
set share size source spring sql src start state static status storage stream string style support system table task
template test text thread timeout type update url user usr util validate value version view window with worker write
""".split()


@dataclass(frozen=True)
class MarkovModels:
    """Per-transition log probability under the random-string model minus that under the identifier model."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score `token`; a positive value means it is more likely under the random-string model."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, index: acc + get(table, index),
        )


def train_models(samples: DataFrame, smoothing: float = 0.5) -> MarkovModels:
    """Fit both first-order models to labelled strings (`sample`, `is_random`). Rows with a null are skipped."""
    tokens = samples.filter(col("is_random").isNotNull()).select(
        "is_random",
        explode(regexp_extract_all("sample", lit(f"{_TOKEN_CHARACTER}+"), 0)).alias(
            "token"
        ),
    )
    observed = tokens.select(
        "is_random", explode(_encode_transitions(col("token"))).alias("step")
    )
    all_transitions = samples.sparkSession.range(_NUM_STATES**2).select(
        col("id").cast("int").alias("step")
    )
    counts = (
        observed.unionByName(all_transitions, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            count_if("is_random").alias("random"),
            count_if(~col("is_random")).alias("ordinary"),
        )
    )
    state_window = Window.partitionBy(floor(col("step") / _NUM_STATES))

    def log_probability(count_col: str) -> Column:
        return log(
            (col(count_col) + smoothing)
            / F.sum(col(count_col) + smoothing).over(state_window)
        )

    ratio = F.round(log_probability("random") - log_probability("ordinary"), 3)
    table = sorted(counts.withColumn("ratio", ratio).collect())
    has_both_classes = any(row.random for row in table) and any(
        row.ordinary for row in table
    )
    return MarkovModels(tuple(row.ratio if has_both_classes else 0.0 for row in table))


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, num_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic training data (`sample`, `is_random`) for an unlabelled corpus.

    Negative samples combine `CODE_WORDS` with up to `num_samples` words from `max_documents` sampled documents,
    using common naming conventions. Positive samples are digests in common key encodings.
    """
    sampled = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)
    words = sampled.select(
        explode(regexp_extract_all(lower("text"), lit(r"\b[a-z]{2,24}\b"), 0)).alias(
            "word"
        )
    )
    sample_ids = docs.sparkSession.range(num_samples)
    corpus_words = bounded_sample(
        pinned(words.distinct()), "word", num_samples
    ).withColumn("id", xxhash64("word"))
    stems = corpus_words.unionByName(
        sample_ids.withColumn("word", _random_code_word(0))
    )
    negatives = stems.select(
        _random_identifier().alias("sample"), lit(False).alias("is_random")
    )
    return negatives.unionByName(
        sample_ids.select(
            _random_string().alias("sample"), lit(True).alias("is_random")
        )
    )


def scan_secrets(
    docs: DataFrame, models: MarkovModels, min_length: int = 16, min_ratio: float = 8.0
) -> DataFrame:
    """Return `doc_id` and the `findings` in each row's `text`, sorted by start offset and then by `RULES` order.

    A finding has a `kind`, a `start` and an exclusive `end` in code points. Tokens of at least `min_length`
    characters with a log-likelihood ratio of at least `min_ratio` are reported as `random`, unless a rule-based
    finding already covers them.
    """
    rules = [
        *RULES,
        Rule(RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}", min_length),
    ]
    matches = concat(
        *[
            _extract_matches(text_or_empty(), rule, rule_index)
            for rule_index, rule in enumerate(rules)
        ]
    )
    # Shuffle only the matches, never the text. Offsets are computed once for duplicate rows.
    deduplicated = docs.groupBy("doc_id", matches.alias("matches")).agg(
        count("*").alias("rows")
    )
    keyed = deduplicated.withColumn("variant", xxhash64("matches"))
    with_offsets = _with_match_offsets(
        keyed.select("doc_id", "variant", "rows", inline_outer("matches"))
    )
    is_rule = col("rule") < len(RULES)
    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start", "rule")
    covered_until = zeroifnull(
        F.max(when(is_rule & col("long_enough"), col("end"))).over(doc_window)
    )
    is_random = models.log_likelihood_ratio(rtrim("match", lit("="))) >= min_ratio
    is_finding = when(is_rule, col("long_enough")).otherwise(
        (col("end") > col("covered_until")) & is_random
    )
    doc_findings = (
        with_offsets.withColumn("covered_until", covered_until)
        .groupBy("doc_id", "variant", "rows")
        .agg(
            sort_array(
                collect_list(when(is_finding, struct("start", "rule", "end")))
            ).alias("found")
        )
    )
    kinds = lit([rule.kind for rule in rules])
    findings = transform(
        "found",
        lambda x: struct(
            get(kinds, x.rule).alias("kind"), x.start.alias("start"), x.end.alias("end")
        ),
    )
    exploded = doc_findings.withColumn("row", explode(sequence(lit(1), "rows")))
    return with_columns_once(exploded, findings=findings).select("doc_id", "findings")


def _extract_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's matches in order, each with the length of the preceding gap."""
    segments = arrays_zip(
        regexp_extract_all(text, lit(rule.pattern), 0).alias("match"),
        split(text, rule.pattern).alias("gap"),
    )
    return transform(
        F.filter(segments, lambda x: x.match.isNotNull()),
        lambda x, match_index: struct(
            lit(rule_index).alias("rule"),
            match_index.alias("turn"),
            length(x.gap).alias("gap"),
            x.match.alias("match"),
            (
                length(regexp_extract(x.match, rule.pattern, rule.group))
                >= rule.min_length
            ).alias("long_enough"),
        ),
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets from the cumulative sum of gap and match lengths."""
    rule_window = Window.partitionBy("doc_id", "variant", "rule").orderBy("turn")
    end = F.sum(col("gap") + length("match")).over(rule_window)
    with_end = matches.repartition("doc_id", "variant").withColumn("end", end)
    return with_end.withColumn("start", col("end") - length("match"))


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition in a token as `source * _NUM_STATES + destination`."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(ALPHABET))
    )
    transitions = zip_with(
        array_prepend(states, 0), states, lambda src, dst: src * _NUM_STATES + dst
    )
    return array_compact(transitions)


def _choose_by_hash(choices: Column, salt: int) -> Column:
    return get(choices, pmod(xxhash64("id", lit(salt)), size(choices)).cast("int"))


def _random_code_word(salt: int) -> Column:
    return _choose_by_hash(split(lit(" ".join(CODE_WORDS)), " "), salt)


def _random_identifier() -> Column:
    parts = [_random_code_word(1), col("word"), _random_code_word(2)]
    capitalised = [initcap(part) for part in parts]
    day = date_format(
        date_from_unix_date(pmod(F.hash("id"), lit(25_000))), "yyyy-MM-dd"
    )
    styles = [
        *[concat_ws(separator, *parts) for separator in ("", "_", "-", "/")],
        concat(parts[0], *capitalised[1:]),
        concat(*capitalised),
        concat(
            capitalised[0], _choose_by_hash(lit(["_", "-", "/"]), 3), capitalised[1]
        ),
        upper(concat_ws("_", *parts)),
        concat(
            parts[1],
            _choose_by_hash(lit(["_", "-", "/"]), 3),
            _choose_by_hash(array(day, lit("v2"), lit("utf8")), 4),
        ),
    ]
    return _choose_by_hash(array(*styles), 5)


def _random_string() -> Column:
    hex_digest = sha2(col("id").cast("string"), 256)
    base64_digest = base64(unhex(hex_digest))
    alnum, url_safe = (
        translate(base64_digest, "+/", replacement) for replacement in ("", "-_")
    )
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64_digest,
        url_safe,
        alnum,
        upper(alnum),
        lower(alnum),
    ]
    return substring(_choose_by_hash(array(*encodings), 6), 1, 32)
