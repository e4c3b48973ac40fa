"""Synthetic source files, commits and renames that cover edge cases."""

import random
from datetime import timedelta

from tests.support.tables import NOON, make_source_rows

ALL_CONSTRUCTS_SOURCE = '''
"""A docstring."""
import os.path as p, sys
from . import sibling
from .. import *
from pkg.util import helper, helper as again, Missing
type Pair[T, *Ts, **P] = tuple[T, T]
count: int
limit: int = 3
a, (b, [c, *rest]), d.e, f[a] = g = h, h = range(4)
count += count + 1
table[key(a)].size += (key := len) and table[key(a)].size
del a, d.e

@decorate(limit)
class Shape[T: Base()](Base, metaclass=Meta):
    sides = limit
    def area(self, x: note(a), /, y=sides, *more, z=lambda q, r=1: q + r, w, **named) -> Shape:
        global count
        self.perimeter(); self.area(x)
        return [n * n for n in more if n] + list({k: v async for k, v in named})
    def perimeter(self):
        return everything.Shape.area(self)(1).twice()[0](sides)

async def fetch(url):
    async with open_it(url) as (one, two), other():
        await one
        if two:
            pass; pass
    async for item in url:
        continue; break
    else:
        yield item; yield from_it
    try:
        risky(); risky()
    except* ValueError as group:
        print(group); raise
    else:
        pass; pass
    finally:
        pass; pass

def fetch(url, helper=helper):
    def inner():
        nonlocal url
        return inner() or everything.fetch(url) or again()
    def fetch(): return everything.fetch(), x.fetch()
    while not url:
        url -= 1; assert url, f"{url!r:>{limit}} and {' '}   "
    else:
        pass; pass
    try:
        helper(); sys.exit(-1 if url > 2 >= 1 else +2)
    except (error, OSError) as error:
        print(error); error = None
    except:
        pass; pass
    else:
        one; two
    finally:
        pass; pass
    with lock as held, lock:
        held[1:2, ::3]; print(*held, **held)
    match url:
        case [1, first, *others] if first:
            first; others
        case {"k": Shape(sides=4) as found, **extra} | None:
            pass
        case _:
            b"raw"; u"old"; 1.5; 2j; ...; True
    if url:
        1; 2
    elif limit:
        3; 4
    else:
        5; 6
'''

_CLONE_TEMPLATE = "def {}(x):\n    y = x  {}\n    if y:\n        return {}\n"

EDGE_CASE_FILES = {
    "everything.py": ALL_CONSTRUCTS_SOURCE,
    "empty.py": "",
    "missing.py": None,
    "only_comment.py": "# nothing\n\n\n",
    "line_ends.py": "a = 1\r\nb = '''x  \r\n  y\t\r'''\rc = a\r",
    "separators.py": "\x0cs = 'a\N{LINE SEPARATOR}b \x1c c\x85d'  \nt = s\N{COMBINING ACUTE ACCENT}\n\n",
    "wide/名前.py": "é = '𝄞é'; ﬁ = é\ndef 名(ü): return ü(é, fi).ö\n名(é)\nz\N{ZERO WIDTH JOINER}z()\n",
    "bad_bytes.py": b"s = 'a\xffb\xe2\x82'\n",
    "bom.py": b"\xef\xbb\xbfx = 1\n",
    "utf16.py": "x = 1\n".encode("utf-16"),
    "latin.py": b"# coding: latin-1\ns = '\xe9'\n",
    "nul.py": "x = 1\0\n",
    "syntax.py": "def broken(:\n",
    "indent.py": "if x:\npass\n",
    "tabs.py": "if x:\n\tpass\n        pass\n",
    "late_fault.py": "return 1\nprint('\\d')\n",
    "too_deep.py": "x = " + "+".join(["1"] * 100_000),
    "too_nested.py": "x = " + "-" * 10_000 + "1",
    "deep.py": "x = " + "+".join(["x"] * 150),
    "clones/one.py": _CLONE_TEMPLATE.format("first", "", "'a'")
    + _CLONE_TEMPLATE.format("second", "# same", '"a"'),
    "clones/two.py": _CLONE_TEMPLATE.format("third", "", "'b'")
    + "class K:\n"
    + "  def m(s): 1; 2; 3\n" * 2,
    "pkg/__init__.py": "from . import util, absent\nfrom .util import helper\nimport pkg\n",
    "pkg/util.py": "from pkg.util import helper\nimport pkg.deep.leaf\ndef helper(): helper()\n",
    "src/pkg/util.py": "from pkg.util import helper\nclass helper: helper()\n",
    "pkg/deep/leaf.py": "from .... import syntax\nfrom .. import util\ndef f(a: helper()):\n  import everything\n",
    "src/__init__.py": "from . import nothing, empty\n",
    "src.py": "import src\n",
    "v1.2/sub/mod.v2.py": "from .. import x\nfrom ...pkg import util\n",
    "vendor/lib.py": "pass\n",
    "builder/x.py": "pass\n",
    "Build/x.py": "pass\n",
    "src/build/x.py": "pass\n",
    "a/tests/x.py": "pass\n",
    "test_x.py": "pass\n",
    "x_test.py": "pass\n",
    "a.py": "pass\n",
    "a-b/c.py": "pass\n",
    "a/b.py": "pass\n",
    ".hidden/_100% [x]#.py": "pass\n",
    "notes.py/readme.txt": "text\n",
    "upper.PY": "pass\n",
}

_VERSIONS = [
    None,
    "",
    "def f(:\n",
    "if x:\npass\n",
    "def f(x):\n    return x\n",
    "\n\ndef f(x):  # moved\n    return x\n",
    "def f(x):\n    return -x\nclass C:\n    def f(s): f(1)\n",
    "def f(): 1\nasync def f(x):\n    return x\nclass C: pass\n",
]
_PATHS = ["a.py", "b.py", "c/d.py", "c/e.py", "f.py", "g.txt"]
# Maps each commit to its parent. Covers branches, unknown and unscanned parents, a self-loop and a cycle.
_PARENTS = {
    **{f"c{i}": f"c{i - 1}" for i in range(1, 12)},
    **{
        "c0": None,
        "branch": "c3",
        "shallow": "unknown",
        "unscanned": "c11",
        "after_gap": "unscanned",
    },
    **{"self": "self", "x": "y", "y": "z", "z": "x", "tail": "x", "tip": "tail"},
}


def build_tables(seed):
    """Generate the `source_files`, `repo_commits` and `file_renames` tables."""
    rng = random.Random(seed)
    files = make_source_rows(EDGE_CASE_FILES, "awkward", "head") + make_source_rows(
        {"readme.md": "text"}, "no-python", "head"
    )
    files += make_source_rows(
        {"fork.py": EDGE_CASE_FILES["clones/one.py"]}, "fork", "head"
    )
    commits = [
        {"repo": repo, "commit_sha": "head", "committed_at": NOON}
        for repo in ["awkward", "no-python", "fork"]
    ]
    renames = []
    for repo in ["one", "two"]:
        tree = {}
        for commit, parent in _PARENTS.items():
            committed_at = NOON + timedelta(hours=rng.randrange(6))
            commits.append(
                {
                    "repo": repo,
                    "commit_sha": commit,
                    "parent_sha": parent,
                    "committed_at": committed_at,
                }
            )
            current_paths = rng.sample(_PATHS, rng.choice([3, 5, 6]))
            candidate_contents = [
                tree[path] for path in tree if path not in current_paths
            ] or _VERSIONS
            tree = {
                path: tree[path] if path in tree else rng.choice(candidate_contents)
                for path in current_paths
            }
            tree[current_paths[0]] = rng.choice(_VERSIONS)
            if commit != "unscanned":
                files += make_source_rows(tree, repo, commit, committed_at)
            for path in rng.sample(_PATHS, rng.randrange(3)):
                old_path = rng.choice([*_PATHS, "never.py"])
                renames.append(
                    {
                        "repo": repo,
                        "commit_sha": commit,
                        "new_path": path,
                        "old_path": old_path,
                    }
                )
    return {
        "source_files": files + rng.sample(files, 30),
        "repo_commits": commits,
        "file_renames": renames,
    }
