"""taxkin: tax filing units and poverty measures from household survey microdata, on Spark.

The library links person-level survey files, groups people into tax filing units by
dependency rules, exports one record per unit for an external tax calculator, and joins
baseline and reform results back to estimate poverty-unit resources, poverty rates, gaps
and replicate-weight intervals.  Every step is a DataFrame -> DataFrame function, so the
same code runs on one state or on national files.
"""

from taxkin.config import SurveyConfig, DEFAULT_CONFIG

__all__ = ["SurveyConfig", "DEFAULT_CONFIG"]
