-- An expression for the precision-recall area of 0/1 predictions, from their four counts.
CASE WHEN tp + fn = 0 THEN 0
     WHEN tp + fp = 0 THEN fn / (fn + tn)
     ELSE tp / (tp + fn) * tp / (tp + fp) + fn / (tp + fn) * (tp / (tp + fp) + (tp + fn) / (tp + fp + fn + tn)) / 2
END
