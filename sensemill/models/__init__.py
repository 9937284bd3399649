"""Models of study data, trained with MLlib on features aggregated in Spark. Only model weights leave the cluster."""
