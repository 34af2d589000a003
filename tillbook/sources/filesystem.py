"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_RUN_FILE = "_run.json"


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._locate("").getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._locate(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def move_into_place(self, temp_name: str, name: str) -> None:
        """Rename ``temp_name`` to ``name``, which must not exist yet."""
        if self.has(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(
                f"cannot create {self / name}: another writer got there first"
            )

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_into_place(temp_name, name)

    def claim(self, **run_config: Any) -> None:
        """Save the run config, or verify it matches the saved one, so a restart cannot mix runs."""
        if not self.has(_RUN_FILE):
            self.write_json(_RUN_FILE, run_config)
        elif (saved_config := self.read_json(_RUN_FILE)) != run_config:
            raise ValueError(
                f"{self.path} holds the results of another run: {saved_config}"
            )

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._new_subfolder(prefix)
        self._files.deleteOnExit(self._locate(name))
        return self / name

    def removable_subfolder(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named subfolder and return its path and a callback that deletes it."""
        name = self._new_subfolder(prefix)
        return self / name, lambda: self._files.delete(self._locate(name), True)

    def _new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        return name

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(self / name)
