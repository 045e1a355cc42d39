"""Finds texts that are a known licence, by the digest of their canonical form.

Two copies of a licence rarely agree to the letter: they differ in case, punctuation, line
breaks, the copyright line and spellings ("licence", "license"). The canonical form drops
all of that. Its SHA-256 digest is joined to the digests of the known licences, so each
text is compared with all of them at once. Besides whole texts, single lines are looked up
in the same way, for notices that name a licence inside a longer text.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

#: Full texts, in files named after the licence. What follows an underscore tells versions apart.
TEXTS = Path(__file__).with_name("licence_texts")

_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.

"""

#: Licence identifiers and the short texts or one-line notices that stand for them.
KNOWN: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("ISC", _ISC),
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "Licensed under the MIT License."),
)

#: Spellings that mean the same, after lower-casing.
SPELLINGS: tuple[tuple[str, str], ...] = (
    ("licenc", "licens"),
    ("sub-licens", "sublicens"),
    ("non-infring", "noninfring"),
    ("merchantibility", "merchantability"),
    ("https://", "http://"),
    ("this work is licensed", "licensed"),
    ("this software is licensed", "licensed"),
    ("released under", "licensed under"),
    ("distributed under the terms of", "licensed under"),
    ("all rights reserved", ""),
)

#: Where the wording of a licence begins, in lower case.
_WORDING = (
    r"\b(?:permission (?:is|to)\b|(?:dual[ -])?licen[cs]ed\b|(?:released|distributed|available|provided) under\b|redistribution\b"
    r"|all rights reserved|spdx-|everyone is permitted|this (?:software|work|program|file|library|code|package|project|source)\b"
    r"|(?:the )?(?:mit|isc|apache|bsd|mozilla public|gnu [a-z ]{0,15}public) licen[cs]e)"
)
#: The end of a sentence, which the dot of an initial or of "Inc." before an address isn't.
_END = r"(?<!\b(?:\p{L}|dr|jr|st))[.;](?=\s*$|\s+(?!and\b|[<(&]))"
#: A mark with a year or a second mark, and the holder. It opens the line or follows a licence's name.
COPYRIGHT = (
    r"(?:^[^\p{L}]*|(\blicen[cs]e[\s\p{P}]+(?:\(mit\)\s+)?))"
    rf"(?:(?:copyright|\(c\)|©)(?:(?!{_WORDING}|{_END}).){{0,100}}?(?:\d{{4}}|yyyy|<year>|\(c\)|©).*?(?:(?={_WORDING})|{_END}\s*|$))+"
)


def _canonical_line(line: Column) -> Column:
    out = F.regexp_replace(F.lower(line), COPYRIGHT, "$1")
    for spelt, instead in SPELLINGS:
        out = F.replace(out, F.lit(spelt), F.lit(instead))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without punctuation, copyright statements and empty
    lines, in one spelling and with single blanks. Joined by blanks they are the canonical
    form of the text, however it was wrapped."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), _canonical_line)
    return F.filter(lines, lambda line: line != "")


def full_texts() -> list[tuple[str, str]]:
    """Licence identifiers and full texts, in the forms in which they are passed on: with and
    without what follows the terms, and short ones with or without a title and numbers."""
    out = []
    for file in sorted(TEXTS.glob("*.txt")):
        licence, text = file.stem.split("_")[0], file.read_text(encoding="utf-8")
        out.append((licence, text))
        for end in re.finditer(r"END OF TERMS AND CONDITIONS|(?=\n *Exhibit A - )", text):
            out += [(licence, text[: end.start()]), (licence, text[: end.end()])]
    two = dict(out)["BSD-2-Clause"]
    three = two.replace("THIS SOFTWARE IS", _ENDORSEMENT + "THIS SOFTWARE IS", 1)
    for licence, text, titles in (
        ("BSD-2-Clause", two, ("", "BSD 2-Clause License\n", "The 2-Clause BSD License\n", 'BSD 2-Clause "Simplified" License\n')),
        ("BSD-3-Clause", three, ("", "BSD 3-Clause License\n", "The 3-Clause BSD License\n", 'BSD 3-Clause "New" or "Revised" License\n')),
    ):
        out += [(licence, title + body) for title in titles for body in (text, re.sub(r"(?m)^[1-3]\. ", "", text))]
    return out + [("MIT", "The MIT License\n" + _MIT), ("MIT", "The MIT License (MIT)\n" + _MIT), ("ISC", "ISC License\n" + _ISC)]


def digests(spark: SparkSession, known: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of the known texts, a few rows; by default of all there are."""
    table = spark.createDataFrame(list(known or (*KNOWN, *full_texts())), "licence string, text string")
    whole = F.array_join(canonical_lines(F.col("text")), " ")
    return table.groupBy(F.sha2(whole, 256).alias("digest")).agg(F.min("licence").alias("licence"))


def licence_scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licence`` and ``notices`` of every document.

    ``licence`` is that of the whole text, null where it is none of the known ones.
    ``notices`` has the licences that single lines stand for, each once and sorted; it is
    empty where there are none, and for null and empty texts. ``known`` comes from
    :func:`digests` and is broadcast. Repeated rows each give a row; other columns of
    ``docs`` are left out.
    """
    lines = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("_row"), canonical_lines(F.col("text")).alias("_lines")
    )
    parts = F.concat(F.array(F.array_join("_lines", " ")), F.col("_lines"))
    parts = lines.select("doc_id", "_row", F.posexplode(parts).alias("_place", "_part"))
    found = parts.withColumn("digest", F.sha2("_part", 256)).join(F.broadcast(known), "digest", "left")
    return (
        found.groupBy("_row", "doc_id")
        .agg(
            F.max(F.when(F.col("_place") == 0, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(F.col("_place") > 0, F.col("licence")))).alias("notices"),
        )
        .drop("_row")
    )
