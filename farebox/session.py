"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``; this module only reads that setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "farebox", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "4g"
) -> SparkSession:
    """A local session with adaptive execution, UTC session time and no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local folder would not be
    visible to other executors, so the caller must configure one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder; return it.

    A session may name the folder only in its configuration; the context is
    then pointed at it.  A context that already has a checkpoint folder keeps
    it.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = shared_dir(spark)
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df):
    """Checkpoint ``df`` eagerly into the shared folder and return the checkpointed copy.

    Later plans read the checkpoint files instead of recomputing ``df``, and a
    lost executor does not force its lineage to be replayed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (``mapInPandas``, stateful
    streaming functions) call this.  It zips the package on the driver and
    adds it with ``addPyFile``, which Spark distributes to every executor; a
    deployment that already installs the package on executors (or passes it
    with ``--py-files``) loses nothing by it.
    """
    import os
    import tempfile
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import farebox

    root = Path(farebox.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="farebox-pyfiles-"), "farebox.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for p in sorted(root.rglob("*.py")):
            z.write(p, p.relative_to(root.parent).as_posix())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
