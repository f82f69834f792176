"""Licence of every file in a tree: by its own notice, or from the nearest directory above."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.operators.joins import broadcast_if_small

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Licence texts, the standard headers of licences too long to repeat, and short notices.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        _MIT,
        _MIT + """ The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "Released under the MIT License.",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License.""",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "BSD-2-Clause": (f"{_BSD} {_BSD_WARRANTY}", "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (f"{_BSD} {_BSD_NAMES} {_BSD_WARRANTY}", "Licensed under the BSD 3-Clause License."),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "GPL-3.0": (
        _GNU.format(name="GNU General Public License", version=3),
        "This work is licensed under the GNU General Public License, version 3.",
        "Redistribute it under the terms of the GNU General Public License, version 3 or any later version.",
    ),
    "GPL-2.0": (
        _GNU.format(name="GNU General Public License", version=2),
        "Licensed under the GNU General Public License, version 2.",
    ),
    "LGPL-3.0": (
        _GNU.format(name="GNU Lesser General Public License", version=3),
        "Licensed under the GNU Lesser General Public License, version 3.",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "proprietary": ("All rights reserved.",),
}
# Says nothing about a licence beside it, so it only counts where no other is named.
LAST_RESORT = "proprietary"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)([.-].*)?$"
# Passages are compared only if they have a word that licence notices can't do without.
CUE = r"(?i)licen[sc]e|copyright|permission|redistribut|rights reserved|public domain"
MIN_COSINE = 0.7
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
# The comment that a source file starts with, and lines without words between its paragraphs.
HEADER = r"^(?:\s*+(?:#|//|/?\*|--|;|%|<!--)[^\n]*+\n?)++"
GAP = r"\n[\s#*/;%-]*\n"


def _templates() -> list[tuple[str, str]]:
    """Every licence with each of its texts, its SPDX line included."""
    named = [(licence, f"SPDX-License-Identifier: {licence}") for licence in TEMPLATES if licence != LAST_RESORT]
    return [(licence, text) for licence, texts in TEMPLATES.items() for text in texts] + named


def _passages(path, text):
    """What is compared of a file: lines and sentences, paragraphs, its header, and all of a licence file."""
    nothing = F.array().cast("array<string>")
    sentences = F.split(text, r"\n|(?<=[.!?;])\s+(?=\p{Lu})")
    paragraphs = F.split(text, GAP)
    whole = F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILE)
    return F.concat(
        sentences,
        F.when(F.size(paragraphs) > 1, paragraphs).otherwise(nothing),
        F.array(F.regexp_extract(text, HEADER, 0)),
        F.when(whole, F.array(text)).otherwise(nothing),
    )


def _terms(passages: DataFrame) -> DataFrame:
    """``key, term, tf`` of each passage; its key stands for it, so that no word carries a long text along."""
    words = F.regexp_extract_all(F.lower("passage"), F.lit(WORD), F.lit(0))
    return passages.select("key", F.explode(words).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))


def _word_frequency(texts: DataFrame) -> DataFrame:
    """``term, files``: how many texts have each word.

    All words are counted, not only those that are asked for: a task then hands
    on each word once, however many are asked for.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"))
    return texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("files"))


def licence_notices(files: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence that each file names itself: ``id, licence, score`` for files that name one.

    Headers, paragraphs and lines with a licence cue, and licence files as a
    whole, are compared with the licences' texts by the cosine of their TF-IDF
    vectors. Every word's document frequency is counted over all files. The best
    passage of at least ``MIN_COSINE`` decides; ties go to the first licence by
    name. "All rights reserved" counts only where nothing else matches. NULL
    texts name none.
    """
    spark = files.sparkSession
    texts = files.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cues = F.array_distinct(F.filter(_passages(F.coalesce("id", F.lit("")), F.col("text")), lambda p: p.rlike(CUE)))
    passages = texts.where(F.col("text").rlike(CUE)).select("id", F.explode(cues).alias("passage"))
    passages = stored(passages.withColumn("key", F.md5("passage")), "licence-passages")
    # A notice is scored once, however many files have it.
    counted = stored(_terms(passages.dropDuplicates(["key"])), "licence-terms")
    template = spark.createDataFrame([(number, *t) for number, t in enumerate(_templates())], "notice int, licence string, passage string")
    template = template.withColumn("key", F.md5("passage"))
    known = template.join(_terms(template), "key").select("notice", "licence", "term", "tf")

    vocabulary = stored(counted.select("term").union(known.select("term")).distinct(), "licence-vocabulary")
    frequency = _word_frequency(texts)
    total = F.lit(float(files.count() + 1))
    idf = (1 + F.log(total / (1 + F.coalesce("files", F.lit(0))))).alias("idf")
    weights = stored(vocabulary.join(frequency, "term", "left").select("term", idf), "licence-weights")

    weight = (F.col("tf") * F.col("idf")).alias("w")
    vectors = known.join(broadcast_if_small(weights), "term").select("notice", "licence", "term", weight)
    lengths = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    vectors = stored(vectors.join(lengths, "notice").select("notice", "licence", "term", (F.col("w") / F.col("norm")).alias("unit")), "licence-vectors")
    counted = counted.join(broadcast_if_small(weights), "term").select("key", "term", weight)
    norms = counted.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    scores = (
        counted.join(F.broadcast(vectors), "term")
        .groupBy("key", "licence", "notice")
        .agg(F.sum(F.col("w") * F.col("unit")).alias("dot"))
        .join(norms, "key")
        .withColumn("score", F.round(F.col("dot") / F.col("norm"), 6))
        .where(F.col("score") >= MIN_COSINE)
        .groupBy("key")
        .agg(F.min(F.struct((F.col("licence") == LAST_RESORT).alias("last"), (-F.col("score")).alias("worse"), "licence")).alias("best"))
    )
    return (
        passages.select("id", "key").join(broadcast_if_small(stored(scores, "licence-scores")), "key")
        .groupBy("id")
        .agg(F.min("best").alias("best"))
        .select("id", F.col("best.licence").alias("licence"), (-F.col("best.worse")).alias("score"))
    )


def licence_scan(files: DataFrame) -> DataFrame:
    """Every file's licence: its own notice, or that of the licence file in the nearest directory above.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``. A file
    without a notice inherits from the closest directory, its own included, that
    has a licence file naming one; of several there the best match counts, then
    the first by name. Only distinct directories are matched with their
    ancestors, so a directory with a third of all files costs one lookup.

    A NULL path inherits nothing and, as no notice can be tied to it, has no
    licence. Rows that repeat a path share the path's licence. An empty table
    gives an empty result.

    Returns ``path, licence, score, origin``: ``own``, the directory inherited
    from, or NULL.
    """
    own = stored(licence_notices(files), "licences")
    folder = lambda path: F.when(F.contains(path, F.lit("/")), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")
    declared = (
        own.where(F.regexp_extract("id", "[^/]*$", 0).rlike(LICENCE_FILE))
        .withColumn("dir", folder(F.col("id")))
        .groupBy("dir")
        .agg(F.min(F.struct((-F.col("score")).alias("worse"), "licence")).alias("best"))
        .select(F.col("dir").alias("above"), F.col("best.licence").alias("dir_licence"))
    )
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        files.select(folder(F.col("path")).alias("dir"))
        .distinct()
        .select("dir", F.explode(F.array_distinct(above)).alias("above"))
        .join(broadcast_if_small(declared), "above")
        .withColumn("depth", F.length("above"))
        .groupBy("dir")
        .agg(F.max(F.struct("depth", "above", "dir_licence")).alias("near"))
        .select("dir", "near.above", "near.dir_licence")
    )
    return (
        files.select("path", folder(F.col("path")).alias("dir"))
        .join(own.withColumnRenamed("id", "path"), "path", "left")
        .join(broadcast_if_small(nearest), "dir", "left")
        .select(
            "path",
            F.coalesce("licence", "dir_licence").alias("licence"),
            "score",
            F.when(F.col("licence").isNotNull(), "own").otherwise(F.col("above")).alias("origin"),
        )
    )
