"""A SparkSession configured the way the statement jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "statemint", **conf: str) -> SparkSession:
    """A session with UTC time, AQE on and the UI off; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of this session.

    Steps that run Python on executors need the package there. When it was
    deployed with ``--py-files`` or installed on the nodes this is harmless;
    otherwise a zip of the package is added to the SparkContext once, placed
    in a new folder under the shared checkpoint folder.
    """
    import io
    import os
    import zipfile

    from statemint.config import work_folder
    from statemint.sources.files import file_system

    sc = spark.sparkContext
    if getattr(sc, "_statemint_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    folder = work_folder(spark, "package")
    fs, own = file_system(folder)
    fs.create_dir(own, recursive=True)
    with fs.open_output_stream(f"{own}/statemint.zip") as out:
        out.write(archive.getvalue())
    sc.addPyFile(f"{folder}/statemint.zip")
    sc._statemint_shipped = True
