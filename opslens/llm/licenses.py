"""Name the licences that texts mention, with ordered signature rules in Spark's own functions.

Each licence has a name pattern and a keyword. Four forms of a mention (a machine-readable
tag, a grant, a named text and a bare name) make four rules of every licence. A rule is
tried only where its keyword occurs. Rules are applied in order of priority, and each match
is an interval of the text. A match within the interval of one with a higher priority is not
reported again; one that only overlaps it is.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The name is also that of a web server, so a version alone is no licence.
_APACHE = r"apache(?:\s+software)?\s+licen[sc]e(?:[,\s-]+(?:version\s+|v\.?\s*){0}|[,\s-]+{1}|\s+{0})|apache-{0}|apache\s+(?:version\s+|v\.?\s*)?{0}\s+licen[sc]e"

#: Label, keyword in lower case with one blank for any blanks and hyphens, pattern of the name. More specific names stand before those that they contain.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[sc]e,?(?:\s+\(agpl\))?,?\s+(?:version\s+|v\.?\s*)?3(?:\.0)?"),
    ("agpl", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[sc]e"),
    ("agpl-3.0", "agpl", r"agpl[\s-]*v?3(?:\.0)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e,?(?:\s+\(lgpl\))?,?\s+(?:version\s+|v\.?\s*)?3(?:\.0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e,?(?:\s+\(lgpl\))?,?\s+(?:version\s+|v\.?\s*)?2\.1"),
    ("lgpl", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e"),
    ("lgpl-2.0", "library general", r"(?:gnu\s+)?library\s+general\s+public\s+licen[sc]e"),
    ("lgpl-3.0", "lgpl", r"lgpl[\s-]*v?3(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl[\s-]*v?2\.1"),
    ("lgpl-2.0", "lgpl", r"lgpl[\s-]*v?2(?:\.0)?"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl-3.0", "general public", r"(?:gnu\s+)?general\s+public\s+licen[sc]e,?(?:\s+\(gpl\))?,?\s+(?:version\s+|v\.?\s*)?3(?:\.0)?"),
    ("gpl-2.0", "general public", r"(?:gnu\s+)?general\s+public\s+licen[sc]e,?(?:\s+\(gpl\))?,?\s+(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("gpl", "general public", r"(?:gnu\s+)?general\s+public\s+licen[sc]e"),
    ("gpl-3.0", "gpl", r"gpl[\s-]*v?3(?:\.0)?"),
    ("gpl-2.0", "gpl", r"gpl[\s-]*v?2(?:\.0)?"),
    ("gfdl", "free documentation", r"(?:gnu\s+)?free\s+documentation\s+licen[sc]e"),
    ("apache-2.0", "apache", _APACHE.format("2(?:\\.0)?", "2\\.0")),
    ("apache-1.1", "apache", _APACHE.format("1\\.1", "1\\.1")),
    ("apache", "apache", r"apache(?:\s+software)?\s+licen[sc]e"),
    ("mit-0", "mit", r"mit\s+no\s+attribution"),
    ("mit", "mit", r"mit(?:/x11)?\s+licen[sc]e"),
    ("x11", "x11", r"x11\s+licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:4|four)[\s-]clause\s+bsd|bsd[\s-]4[\s-]clause"),
    ("bsd-3-clause", "bsd", r"(?:3|three)[\s-]clause\s+bsd|(?:new|modified|revised)\s+bsd|bsd[\s-]3[\s-]clause"),
    ("bsd-2-clause", "bsd", r"(?:2|two)[\s-]clause\s+bsd|(?:simplified|freebsd)\s+bsd|bsd[\s-]2[\s-]clause"),
    ("0bsd", "bsd", r"(?:0|zero)[\s-]clause\s+bsd|0bsd"),
    ("bsd", "bsd", r"bsd\s+licen[sc]e"),
    ("cc-by-nc-sa-4.0", "nc sa", r"cc[\s-]by[\s-]nc[\s-]sa[\s-]4\.0"),
    ("cc-by-nc-nd-4.0", "nc nd", r"cc[\s-]by[\s-]nc[\s-]nd[\s-]4\.0"),
    ("cc-by-nc-sa", "nc sa", r"cc[\s-]by[\s-]nc[\s-]sa"),
    ("cc-by-nc-nd", "nc nd", r"cc[\s-]by[\s-]nc[\s-]nd"),
    ("cc-by-nc-4.0", "by nc", r"cc[\s-]by[\s-]nc[\s-]4\.0"),
    ("cc-by-nc", "by nc", r"cc[\s-]by[\s-]nc"),
    ("cc-by-sa-4.0", "by sa", r"cc[\s-]by[\s-]sa[\s-]4\.0"),
    ("cc-by-sa-3.0", "by sa", r"cc[\s-]by[\s-]sa[\s-]3\.0"),
    ("cc-by-sa", "by sa", r"cc[\s-]by[\s-]sa"),
    ("cc-by-nd", "by nd", r"cc[\s-]by[\s-]nd"),
    ("cc-by-4.0", "cc", r"cc[\s-]by[\s-]4\.0"),
    ("cc-by-3.0", "cc", r"cc[\s-]by[\s-]3\.0"),
    ("cc0-1.0", "cc0", r"cc0(?:[\s-]1\.0)?"),
    ("cc", "creative commons", r"creative\s+commons(?:\s+[a-z-]+){0,4}\s+licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla\s+public\s+licen[sc]e,?\s+(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla\s+public\s+licen[sc]e,?\s+(?:version\s+|v\.?\s*)?1\.1"),
    ("mpl", "mozilla", r"mozilla\s+public\s+licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse\s+public\s+licen[sc]e,?\s*(?:-\s*)?(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("epl", "eclipse", r"eclipse\s+public\s+licen[sc]e"),
    ("eupl", "european union", r"european\s+union\s+public\s+licen[sc]e"),
    ("cddl", "common development", r"common\s+development\s+and\s+distribution\s+licen[sc]e"),
    ("isc", "isc", r"isc\s+licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+licen[sc]e"),
    ("bsl-1.0", "boost", r"boost\s+software\s+licen[sc]e"),
    ("artistic", "artistic", r"artistic\s+licen[sc]e"),
    ("ofl-1.1", "open font", r"(?:sil\s+)?open\s+font\s+licen[sc]e"),
    ("psf", "python software", r"python\s+software\s+foundation\s+licen[sc]e"),
    ("odbl", "open database", r"open\s+database\s+licen[sc]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
]

#: The same with the SPDX identifier as the pattern. These are only looked for in tags and grants, as some are common words.
IDENTIFIERS = [
    ("agpl-3.0", "agpl", r"agpl-3\.0"),
    ("agpl", "agpl", r"agpl-1\.0"),
    ("lgpl-3.0", "lgpl", r"lgpl-3\.0"),
    ("lgpl-2.1", "lgpl", r"lgpl-2\.1"),
    ("lgpl-2.0", "lgpl", r"lgpl-2\.0"),
    ("gpl-3.0", "gpl", r"gpl-3\.0"),
    ("gpl-2.0", "gpl", r"gpl-2\.0"),
    ("gpl", "gpl", r"gpl-1\.0"),
    ("gfdl", "gfdl", r"gfdl-1\.[1-3]"),
    ("apache-2.0", "apache", r"apache[\s-]2\.0"),
    ("apache-1.1", "apache", r"apache-1\.1"),
    ("apache", "apache", r"apache-1\.0"),
    ("mit-0", "mit", r"mit-0"),
    ("mit", "mit", r"mit"),
    ("x11", "x11", r"x11"),
    ("bsd-4-clause", "bsd", r"bsd-4-clause"),
    ("bsd-3-clause", "bsd", r"bsd-3-clause"),
    ("bsd-2-clause", "bsd", r"bsd-2-clause"),
    ("0bsd", "0bsd", r"0bsd"),
    ("cc-by-nc-sa-4.0", "nc sa", r"cc-by-nc-sa-4\.0"),
    ("cc-by-nc-nd-4.0", "nc nd", r"cc-by-nc-nd-4\.0"),
    ("cc-by-nc-sa", "nc sa", r"cc-by-nc-sa-[1-3]\.[05]"),
    ("cc-by-nc-nd", "nc nd", r"cc-by-nc-nd-[1-3]\.[05]"),
    ("cc-by-nc-4.0", "by nc", r"cc-by-nc-4\.0"),
    ("cc-by-nc", "by nc", r"cc-by-nc-[1-3]\.[05]"),
    ("cc-by-sa-4.0", "by sa", r"cc-by-sa-4\.0"),
    ("cc-by-sa-3.0", "by sa", r"cc-by-sa-3\.0"),
    ("cc-by-sa", "by sa", r"cc-by-sa-[12]\.[015]"),
    ("cc-by-nd", "by nd", r"cc-by-nd-[1-4]\.[05]"),
    ("cc-by-4.0", "cc by", r"cc-by-4\.0"),
    ("cc-by-3.0", "cc by", r"cc-by-3\.0"),
    ("cc", "cc by", r"cc-by-[12]\.[05]"),
    ("cc0-1.0", "cc0", r"cc0-1\.0"),
    ("mpl-2.0", "mpl", r"mpl-2\.0"),
    ("mpl-1.1", "mpl", r"mpl-1\.1"),
    ("mpl", "mpl", r"mpl-1\.0"),
    ("epl-2.0", "epl", r"epl-2\.0"),
    ("epl", "epl", r"epl-1\.0"),
    ("eupl", "eupl", r"eupl-1\.[0-2]"),
    ("cddl", "cddl", r"cddl-1\.[01]"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib"),
    ("bsl-1.0", "bsl", r"bsl-1\.0"),
    ("artistic", "artistic", r"artistic-[12]\.0"),
    ("ofl-1.1", "ofl", r"ofl-1\.1"),
    ("psf", "psf", r"psf-2\.0"),
    ("psf", "python", r"python-2\.0"),
    ("odbl", "odbl", r"odbl-1\.0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
]

#: An identifier's end, and what stands before one in a tag: also after "or" and "and".
_ID_END = r"(?:\+|-only|-or-later)?(?![.-]?\w)"
_TAG = r"(?<=spdx-licen[sc]e-identifier:[\s(|]{0,20}|spdx-licen[sc]e-identifier:[\w.+()|\x20\t-]{0,200}[\x20\t)](?:or|and)[\x20\t(]{1,9})"
_GRANT = r"(?:licen[sc]ed|released|distributed|available|published)\s+under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?"
#: Forms of a mention by identifier, strongest first. In a tag only the identifier is matched, so others in it are found too.
IDENTIFIER_FORMS = [(rf"(?=%s){_TAG}%s{_ID_END}", 1.0), (rf"{_GRANT}%s{_ID_END}", 0.9)]

#: How a licence can be mentioned, strongest first: the words around its name, and how sure such a mention is.
FORMS = [
    (r"spdx-licen[sc]e-identifier:\s*(?:%s)", 1.0),
    (rf"{_GRANT}(?:%s)(?:\s+licen[sc]e)?", 0.9),
    (r"(?:%s)\s+(?:as\s+published\s+by|for\s+more\s+details|terms\s+and\s+conditions)", 0.8),
    (r"(?:%s)(?:\s+licen[sc]e)?", 0.6),
]

#: Phrases that always count, word by word, and their labels.
PHRASES = [(("mit", "license"), "mit"), (("apache", "license"), "apache"), (("general", "public", "license"), "gpl")]

_MENTION = "struct<start:int,end:int,label:string,score:double>"
_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Without any of these a text holds no keyword that a rule can match; finding them is much cheaper than trying the rules.
_HINTS = ("licen", "gpl", "cc0", "spdx", "bsd", "wtfpl", "apache")
#: The same for what can be broken over lines: a word to look for first, and the pattern.
_SPACED_HINTS = [("cc", r"cc[\s-]by"), ("attribution", r"mit\s+no\s+attribution"), ("under", r"(?:released|distributed|available|published)\s+under\s")]


def rules() -> list[tuple[int, str, str, str, float]]:
    """``(priority, label, keyword, pattern, score)`` of every rule; a lower number goes first."""
    ordered = [(label, word, form % name, score) for form, score in FORMS for label, word, name in LICENSES]
    ordered += [(label, word, form.replace("%s", name), score) for form, score in IDENTIFIER_FORMS for label, word, name in IDENTIFIERS]
    ordered.sort(key=lambda rule: -rule[3])  # names stay before identifiers of the same score
    return [(i, label, word, rf"(?i)(?<![{_WORD}])(?:{pattern})(?![{_WORD}]|\.\d)", score) for i, (label, word, pattern, score) in enumerate(ordered)]


def _rule_array() -> Column:
    return F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.lit(word).alias("word"), F.lit(pattern).alias("pattern"), F.lit(score).alias("score"))
            for _, label, word, pattern, score in rules()
        )
    )


def _intervals(text: Column, rule: Column) -> Column:
    """``(start, end, label, score)`` of every match of a rule; places count characters from 0 and ``end`` is exclusive."""
    parts = F.zip_with(F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda before, match: F.struct(F.length(before).alias("before"), F.length(match).alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MENTION}>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["before"]
        one = F.struct(begin.alias("start"), (begin + part["match"]).alias("end"), rule["label"].alias("label"), rule["score"].alias("score"))
        return F.struct((begin + part["match"]).alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    return F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()), start, add, lambda state: state["found"])


def _detected(lower: Column) -> Column:
    """The matches of all rules, less those within a match of a rule with a higher priority."""
    tried = F.transform(F.array(F.regexp_replace(lower, r"[\s-]+", " ")), lambda plain: F.filter(_rule_array(), lambda r: F.contains(plain, r["word"])))[0]

    def apply(kept: Column, r: Column) -> Column:
        outside = lambda x: ~F.exists(kept, lambda k: (k["start"] <= x["start"]) & (x["end"] <= k["end"]))
        return F.when(F.regexp_like(lower, r["pattern"]), F.concat(kept, F.filter(_intervals(lower, r), outside))).otherwise(kept)

    return F.aggregate(tried, F.array().cast(f"array<{_MENTION}>"), apply)


def _phrase_places(words: Column) -> Column:
    """``(word, label)`` of every place where a phrase's words stand one after another; places count words from 0."""

    def here(i: Column, phrase: tuple[str, ...]) -> Column:
        test = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            test &= F.get(words, i + k) == word
        return F.coalesce(test, F.lit(False))

    label = lambda i: F.coalesce(*(F.when(here(i, phrase), F.lit(label)) for phrase, label in PHRASES))
    places = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(i.alias("word"), label(i).alias("label")))
    return F.filter(places, lambda x: x["label"].isNotNull())


def find_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_words``, ``phrase_places``, ``mentions``, ``labels`` and ``score``; columns of these names are replaced.

    ``phrase_places`` are the places of the fixed phrases, and ``mentions`` what the rules
    found: ``start``, ``end`` (exclusive), ``label`` and ``score``, by priority. ``labels`` (sorted,
    distinct) has their labels and those of all rules. ``score`` is 0 without a label
    and up to 1 for a machine-readable tag. A NULL or empty text has no words.
    """
    own = {"n_words", "phrase_places", "mentions", "labels", "score", text.lower()}
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in own]
    whole = F.coalesce(F.col(text), F.lit(""))
    lower = F.translate(whole, *_ASCII)
    hinted = functools.reduce(Column.__or__, (F.contains(F.lower(whole), F.lit(x)) for x in _HINTS))
    for word, pattern in _SPACED_HINTS:
        hinted |= F.contains(lower, F.lit(word)) & F.regexp_like(lower, F.lit(pattern))
    words = F.regexp_extract_all(lower, F.lit(f"[{_WORD}]+"), F.lit(0))
    phrased = F.regexp_like(whole, F.lit("(?i)license"))
    found = df.select(
        *rest,
        F.regexp_count(whole, F.lit(f"[{_WORD}]+")).cast("long").alias("n_words"),
        F.when(phrased, F.transform(F.array(words), _phrase_places)[0]).alias("phrase_places"),
        F.when(hinted, F.transform(F.array(lower), _detected)[0]).alias("mentions"),
    )
    none = F.array().cast("array<string>")
    by_phrase = F.coalesce(F.array_distinct(F.col("phrase_places.label")), none)
    return found.select(
        *rest,
        "n_words",
        F.coalesce("phrase_places", F.array().cast("array<struct<word:int,label:string>>")).alias("phrase_places"),
        F.coalesce("mentions", F.array().cast(f"array<{_MENTION}>")).alias("mentions"),
        F.array_sort(F.array_union(by_phrase, F.coalesce(F.array_distinct("mentions.label"), none))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("mentions.score"), F.lit(0.0)), F.when(F.size(by_phrase) > 0, 0.6).otherwise(0.0)).alias("score"),
    )
