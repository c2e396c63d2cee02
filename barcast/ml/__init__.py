"""Dense networks and linear models: distributed training, persistence and scoring."""
