import math
import re
from collections import Counter

import pytest

from crimelens.llm.licences import WORD, _templates, _word_frequency, licence_scan

SCHEMA = "path string, text string"


def scan(spark, rows):
    return {(r.path, r.licence, r.origin) for r in licence_scan(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_own_notice_then_nearest_directory(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE.txt", "Intro.\nLicensed under the Apache License, Version 2.0."),
        ("a/b/code.py", "x = 1"),
        ("a/b/own.py", "Licensed under CC BY-NC 4.0.\nx = 1"),
        ("ab/code.py", "The king gave him licence to trade in the city and the country around it."),
        ("top.py", None),
    ]
    assert scan(spark, rows) == {
        ("LICENSE", "MIT", "own"),
        ("a/LICENSE.txt", "Apache-2.0", "own"),
        ("a/b/code.py", "Apache-2.0", "a"),
        ("a/b/own.py", "CC-BY-NC-4.0", "own"),
        ("ab/code.py", "MIT", ""),
        ("top.py", "MIT", ""),
    }


def test_an_ordinary_file_passes_nothing_on(spark):
    rows = [("a/readme.txt", "Released under the MIT License."), ("a/other.txt", "text")]
    assert scan(spark, rows) == {("a/readme.txt", "MIT", "own"), ("a/other.txt", None, None)}


def test_odd_rows(spark):
    rows = [(None, "Released under the MIT License."), ("a", ""), ("b/c", None), ("b/c", None), ("long", "word " * 100_000)]
    found = licence_scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.path or "", r.licence) for r in found) == [("", None), ("a", None), ("b/c", None), ("b/c", None), ("long", None)]
    assert scan(spark, []) == set()


# Made-up files with the usual wording: a licence file and headers as they are found in source trees.
BSD_FILE = """Copyright (c) 2021, A. Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{names}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE_HEADER = """# Copyright 2020 Nobody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
import os
"""


def test_whole_files_headers_and_spdx_lines(spark):
    rows = [
        ("two/LICENSE", BSD_FILE.format(names="")), ("three/LICENSE", BSD_FILE.format(names=NAMES)), ("a.py", APACHE_HEADER),
        ("b.c", "// SPDX-License-Identifier: MIT\nint x;"), ("c.c", "/* SPDX-License-Identifier: Apache-2.0 */"),
        ("d.py", "# Copyright 2020 Nobody. All rights reserved.\nx = 1"),
        ("e.py", "# All rights reserved.\n# Released under the MIT License.\nx = 1"),
        ("f.md", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ]
    want = {
        "two/LICENSE": "BSD-2-Clause", "three/LICENSE": "BSD-3-Clause", "a.py": "Apache-2.0", "b.c": "MIT", "c.c": "Apache-2.0",
        "d.py": "proprietary", "e.py": "MIT", "f.md": "MIT",
    }
    assert {path: licence for path, licence, _ in scan(spark, rows)} == want


def test_score_is_the_cosine_over_all_files(spark):
    rows = [("a", "Released under the new MIT License."), ("b", "the new words"), ("c", "new"), ("d", "Released"), ("e", None)]
    files = [set(re.findall(WORD, (t or "").lower())) for _, t in rows]
    idf = lambda w: 1 + math.log((len(rows) + 1) / (1 + sum(w in f for f in files)))
    vector = lambda t: {w: n * idf(w) for w, n in Counter(re.findall(WORD, t.lower())).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    own = vector(rows[0][1])
    scores = [sum(own.get(w, 0) * x for w, x in v.items()) / norm(own) / norm(v) for v in (vector(t) for _, t in _templates())]
    found = {r.path: r.score for r in licence_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"a": pytest.approx(max(scores), abs=1e-6), "b": None, "c": None, "d": None, "e": None}


def test_words_are_counted_before_they_are_looked_up(spark):
    counted = _word_frequency(spark.createDataFrame([("The licence, the MIT licence.",), ("the 2.0-rc words",), ("",)], "text string"))
    assert {r.term: r.files for r in counted.collect() if r.term} == {"the": 2, "licence": 1, "mit": 1, "2.0-rc": 1, "words": 1}
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
