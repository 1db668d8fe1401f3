"""File system access for Python tasks, which cannot use Hadoop's file systems.

Hadoop first resolves the location, including any mount table. The URI scheme and the session's credentials are
then mapped to an Arrow file system, and access is verified on the driver before any task starts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyarrow import fs
from pyspark.sql import SparkSession

from lentigo.workspace import exists, qualify_path, resolve_location

# Maps Arrow's S3 options to Hadoop config keys under fs.s3a, or fs.s3a.bucket.<name> for per-bucket overrides.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


@dataclass(frozen=True)
class Storage:
    """The Arrow file system and path of an existing file or folder, plus its Hadoop ``location``. Usable in tasks."""

    file_system: fs.FileSystem
    path: str
    location: str = ""

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "Storage":
        """Resolve a Spark path to Arrow storage. Raises ``OSError`` if tasks would be unable to access it."""
        if not exists(spark, location):
            raise FileNotFoundError(location)
        storage = cls.of_uri(
            *resolve_location(spark, location),
            spark._jsparkSession.sessionState().newHadoopConf().get,
        )
        if storage.file_system.get_file_info(storage.path).type == fs.FileType.NotFound:
            raise OSError(
                f"Spark reaches {location}, but Arrow does not find it as {storage.path}"
            )
        return replace(storage, location=qualify_path(spark, location))

    def path_of(self, location: str) -> str:
        """Return the Arrow path of a file that Spark listed under this folder."""
        return self.path + location.removeprefix(self.location)

    @classmethod
    def of_uri(
        cls,
        scheme: str,
        authority: str,
        path: str,
        get_conf: Callable[[str], str | None],
    ) -> "Storage":
        """Map URI components to Arrow storage, using ``get_conf`` to look up Hadoop configuration values."""
        match scheme:
            case "file":
                return cls(fs.LocalFileSystem(), path)
            case "hdfs":
                host, _, port = authority.partition(":")
                return cls(fs.HadoopFileSystem(host or "default", int(port or 0)), path)
            case "s3" | "s3a" | "s3n":
                options = {
                    name: get_conf(f"fs.s3a.bucket.{authority}.{key}")
                    or get_conf(f"fs.s3a.{key}")
                    for name, key in _S3_OPTIONS.items()
                }
                return cls(fs.S3FileSystem(**options), authority + path)
            case "gs":
                return cls(fs.GcsFileSystem(), authority + path)
            case "abfs" | "abfss" | "wasb" | "wasbs":
                container, _, host = authority.partition("@")
                key = get_conf(f"fs.azure.account.key.{host}")
                return cls(
                    fs.AzureFileSystem(host.partition(".")[0], account_key=key),
                    container + path,
                )
        raise OSError(f"Python tasks cannot open files under {scheme}://")
