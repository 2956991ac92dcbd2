"""Models trained on purchases and text. Feature engineering, training and scoring run on Spark."""
