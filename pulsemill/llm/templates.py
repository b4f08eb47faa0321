"""Tokenize text and normalize it into two comparison forms using built-in Spark expressions.

The literal form only ignores case. The template form also replaces units, runs of numbers and runs
of names with typed placeholders, so "Mary Jane" matches "Ann". Both forms are integer arrays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    lit,
    regexp_extract_all,
    size,
    transform,
    upper,
    xxhash64,
)

# Placeholder codes used in templates. Every other token is represented by its hash.
NUMBER, NAME, UNIT = 1, 2, 3
# Unicode blocks of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ" r"㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
# Matches a word, one letter of an unspaced script, or a number with decimal and group separators.
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]++|\p{{L}}|[0-9]++(?:[.,/][0-9]++){{0,8}}+"
# English numerals.
NUMERALS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and temperature: regular nouns, then other forms.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee peso degree
""".split()
UNITS = [
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    *"inch inches foot feet yen percent".split(),
    *"mm cm m km ft mph mg g kg oz lb lbs ml l min hr hrs".split(),
]
# Words that often start an English sentence. They are not treated as names even when capitalized.
SENTENCE_STARTERS = """
    a after an and as at but by calculate each every find for from he her his how i if in it its
    let of on she so that the their then there these they this to we what when where which who why
    with you
""".split()


def with_normalized_forms(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``tokens`` once and add their ``literal`` and ``template`` forms.

    ``starts`` holds the index of the first token in each template slot, then the token count.
    """

    def word_in_sql(words: list[str]) -> str:
        return f"word IN ({', '.join(f'xxhash64({word.upper()!r})' for word in words)})"

    # Checking for a first letter in a-z lets most tokens skip the regex match.
    kinds_sql = rf"""zip_with(tokens, literal, (token, word) -> CASE
        WHEN token < 'A' OR {word_in_sql(NUMERALS)} THEN {NUMBER}
        WHEN {word_in_sql(UNITS)} THEN {UNIT}
        WHEN token >= 'a' AND token < '{{' THEN word
        WHEN token RLIKE r'^\p{{Lu}}\p{{Ll}}' AND NOT {word_in_sql(SENTENCE_STARTERS)} THEN {NAME}
        ELSE word
    END)"""
    is_slot_start = f"kind NOT IN ({NUMBER}, {NAME}) OR n = 0 OR kind != kinds[n - 1]"
    starts_sql = (
        f"array_compact(transform(kinds, (kind, n) -> IF({is_slot_start}, n, NULL)))"
    )
    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn(
            "literal", transform("tokens", lambda token: xxhash64(upper(token)))
        )
        .withColumn("kinds", expr(kinds_sql))
        .withColumn("template", expr(f"filter(kinds, (kind, n) -> {is_slot_start})"))
        .withColumn("starts", array_append(expr(starts_sql), size("tokens")))
        .drop("kinds")
    )


def slot_text(slot_index: Column, tokens_col: str, starts_col: str) -> Column:
    """Return the uppercased tokens covered by one template slot."""
    start = col(starts_col)[slot_index]
    stop = col(starts_col)[slot_index + 1]
    return transform(
        F.slice(tokens_col, start + 1, stop - start), lambda token: upper(token)
    )
