"""The library stands alone: it imports nothing outside its own package and Spark's stack."""

from __future__ import annotations

import ast
import pathlib

import leadflow

ALLOWED_ROOTS = {"leadflow", "pyspark", "__future__", "collections", "concurrent", "typing", "os", "sys",
                 "uuid", "hashlib", "threading", "inspect", "argparse", "math", "re", "datetime", "decimal", "json"}


def test_library_imports_only_its_own_package_and_spark():
    root = pathlib.Path(leadflow.__file__).parent
    outside = []
    for path in root.rglob("*.py"):
        if path.relative_to(root).parts[0] == "llm":  # corpus preparation brings tokenizers and hashing
            continue
        for node in ast.walk(ast.parse(path.read_text())):
            names = []
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom) and node.module:
                names = [node.module]
            for name in names:
                if name.split(".")[0] not in ALLOWED_ROOTS:
                    outside.append(f"{path.relative_to(root)}: {name}")
    assert not outside, outside


def test_nothing_else_imports_corpus_preparation():
    root = pathlib.Path(leadflow.__file__).parent
    users = [p for p in root.rglob("*.py") if p.relative_to(root).parts[0] != "llm" and "leadflow.llm" in p.read_text()]
    assert not users, users
