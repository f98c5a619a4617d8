"""A test landing zone backed by the local filesystem."""

from __future__ import annotations

from pathlib import Path

from tests.support.rules import sha256
from tests.support.snapshots import as_bytes


class LandingFolder:
    def __init__(self, root: Path) -> None:
        self.root = root
        root.mkdir()

    def put(self, key: str, body) -> dict:
        """Write bytes, text or a JSON value, and return the manifest entry for it."""
        body, path = as_bytes(body), self.root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
        return {"key": key, "size_bytes": len(body), "sha256": sha256(body)}

    def manifest(self, key: str, files: list, **fields) -> str:
        self.put(key, {"status": "COMPLETE", "files": files} | fields)
        return key
