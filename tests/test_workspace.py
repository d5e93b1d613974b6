"""The work folder stays the same within a session."""

from __future__ import annotations

from types import SimpleNamespace

from shelfsort.workspace import workspace_root


class Context:
    """Names a random folder inside the one it is given, as Spark does."""

    current = None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder):
        self.current = f"file:{folder}/5f3c"


def test_warehouse_folder_is_used_again():
    conf = SimpleNamespace(get=lambda key, default=None: "/warehouse" if "warehouse" in key else default)
    session = SimpleNamespace(conf=conf, sparkContext=Context())
    assert [workspace_root(session), workspace_root(session)] == 2 * ["/warehouse/_work"]
