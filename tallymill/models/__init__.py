"""Models trained on orders: refund risk, segmentation, forecasting and recommendations."""
