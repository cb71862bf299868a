"""Every public function and class of the library says what it does."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import leadflow


def test_public_functions_have_docstrings():
    missing = []
    for info in pkgutil.walk_packages(leadflow.__path__, "leadflow."):
        if info.name.endswith("__main__"):
            continue
        module = importlib.import_module(info.name)
        for name, obj in inspect.getmembers(module, lambda o: inspect.isfunction(o) or inspect.isclass(o)):
            if name.startswith("_") or getattr(obj, "__module__", None) != info.name:
                continue
            if not inspect.getdoc(obj):
                missing.append(f"{info.name}.{name}")
    assert not missing, missing
