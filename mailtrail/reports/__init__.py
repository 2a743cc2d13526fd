"""Reports: DataFrame transformations over mail data that write no persistent output."""
