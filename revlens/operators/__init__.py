"""Analytics operators: DataFrame -> DataFrame functions grouped by ``by``."""
