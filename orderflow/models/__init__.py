"""Models trained on the order feed: volume forecast, amendment risk and customer segmentation."""
