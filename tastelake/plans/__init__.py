"""Jobs: read the raw inputs under a root folder and run one operator or a
multi-step build. Every job has the shape ``job(spark, root) -> DataFrame``."""
