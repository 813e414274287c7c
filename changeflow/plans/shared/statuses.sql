'pending', 'processing', 'shipped', 'delivered', 'cancelled'
