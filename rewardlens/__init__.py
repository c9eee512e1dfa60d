"""rewardlens: audit a member referral programme from its raw exports with PySpark.

``rewardlens.jobs`` holds one ``job(spark, prefix, ...)`` per runnable job;
``rewardlens.plans`` the domain logic over DataFrames; ``rewardlens.operators``
and ``rewardlens.functions`` the reusable DataFrame operators and column
expressions; ``rewardlens.sources`` reading, writing and versioned publishing;
``rewardlens.streaming`` the Structured Streaming jobs.
"""
