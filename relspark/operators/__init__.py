"""Generic DataFrame-in, DataFrame-out operators; they take column names and know no business."""
