SELECT (@mark) AS mark
